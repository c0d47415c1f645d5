"""Mine phrases whose words stand together more often than their parts suggest.

Phrases are counted length by length. A task keeps its counts in a HAT-trie: hash tables under a
shallow trie over the numbers of the words, where a table that grows large bursts into smaller
ones. A full trie leaves the task as sorted runs, one for each first word, and Spark merges the
runs of a word. A phrase can only be frequent if its parts are, so each pass over the texts skips
what a filter of the frequent shorter phrases rules out. That filter has a fixed size and never
rules out a frequent phrase, so all counts are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.batches import parts
from sensorium.sources.stores import written

UNKNOWN = "und"
MOST_WORDS = 3
#: Stands between pieces of text that no phrase reaches over; no UTF-8 text has this byte.
BREAK = b"\xff"
PIECES = bytes.maketrans(ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r\t", ascii_lowercase.encode() + BREAK * 10 + b" ")
#: Bits of a word's number in the key of a phrase; three words fit into 63 bits.
WORD_BITS = 21
WORDS_AT_ONCE = 1 << 19
#: A hash table with more entries bursts; a trie with more entries leaves its task.
BURST, ENTRIES = 1 << 12, 1 << 20
#: Size of the filter of frequent phrases.
FILTER_BITS = 26
#: First words with over a thousandth of all words, so a thousand at most, have their runs split into so many.
HOT_SHARE, HOT_PARTS = 1_000, 64
#: The best phrases of a language are first looked for in so many parts of them.
RANK_PARTS = 64
RUN_COLUMNS = ["first", "part", "rests", "counts"]
RUNS_AT_ONCE = 10_000


class Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def slots(hashes: list[np.ndarray]) -> np.ndarray:
    """Place in the filter of phrases, given the hashes of their first words, their second words and so on."""
    mixed = np.zeros(len(hashes[0]), dtype=np.uint64)
    for h in hashes:
        mixed = (mixed + h) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed >> np.uint64(64 - FILTER_BITS)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


class HatTrie:
    """Counts of word sequences of one length in one language."""

    def __init__(self, length: int, known: np.ndarray | None, hot: frozenset[bytes]):
        self.length, self.known, self.hot = length, known, hot
        self.total = 0
        self.clear()

    def clear(self) -> None:
        self.number, self.hashes = Numbers({BREAK: 0}), np.zeros(1, dtype=np.uint64)
        self.starts, self.tables, self.size = [0], [{}], 0

    def full(self) -> bool:
        return self.size > ENTRIES or len(self.number) > (1 << WORD_BITS) - WORDS_AT_ONCE - MOST_WORDS

    def is_known(self, words: list[np.ndarray]) -> np.ndarray:
        at = slots([self.hashes[w] for w in words])
        return (self.known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def add(self, words: list[bytes]) -> None:
        """Count the sequences in a run of words."""
        numbers = np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
        new = list(self.number)[len(self.hashes):] if len(self.number) > len(self.hashes) else []
        self.hashes = np.concatenate([self.hashes, word_hashes(new)])
        starts = max(0, len(numbers) - self.length + 1)
        each = [numbers[i:starts + i] for i in range(self.length)]
        whole = np.logical_and.reduce([w > 0 for w in each])
        each = [w[whole] for w in each]
        if self.known is not None:
            for part in (slice(0, -1), slice(1, None)):
                frequent = self.is_known(each[part])
                each = [w[frequent] for w in each]
        keys = np.zeros(len(each[0]), dtype=np.int64)
        for w in each:
            keys = keys << WORD_BITS | w
        self.insert(*np.unique(keys, return_counts=True))

    def insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of sorted keys to the tables they belong to."""
        cuts = np.append(np.searchsorted(keys, self.starts), len(keys))
        for i in np.flatnonzero(cuts[1:] > cuts[:-1])[::-1].tolist():
            table, own = self.tables[i], slice(cuts[i], cuts[i + 1])
            self.size -= len(table)
            for key, count in zip(keys[own].tolist(), counts[own].tolist(), strict=True):
                table[key] = table.get(key, 0) + count
            self.size += len(table)
            if len(table) > BURST:
                self.burst(i)

    def burst(self, i: int) -> None:
        """Deal a table out to up to 256 tables, by the next bits in which its keys differ."""
        table = self.tables[i]
        shift = max(0, (min(table) ^ max(table)).bit_length() - 8)
        smaller = defaultdict(dict)
        for key, count in table.items():
            smaller[key >> shift][key] = count
        found = sorted(smaller.items())
        self.starts[i:i + 1] = [self.starts[i], *(prefix << shift for prefix, _ in found[1:])]
        self.tables[i:i + 1] = [own for _, own in found]

    def runs(self) -> pa.RecordBatch:
        """First word, part, what follows it as sorted lines, and their counts; then the trie is empty."""
        names = sorted(self.number)
        place = np.empty(len(names), dtype=np.int64)
        place[np.fromiter(map(self.number.__getitem__, names), dtype=np.int64, count=len(names))] = np.arange(len(names))
        keys = np.fromiter(chain.from_iterable(self.tables), dtype=np.int64, count=self.size)
        counts = np.fromiter(chain.from_iterable(t.values() for t in self.tables), dtype=np.int64, count=self.size)
        each = [place[keys >> WORD_BITS * i & (1 << WORD_BITS) - 1] for i in reversed(range(self.length))]
        part = np.zeros(len(keys), dtype=np.int32)
        if self.hot and self.length > 1:
            is_hot = np.fromiter((name in self.hot for name in names), dtype=bool, count=len(names))
            at = np.flatnonzero(is_hot[each[0]])
            seconds, where = np.unique(each[1][at], return_inverse=True)
            split = [xxhash.xxh32_intdigest(names[w]) % HOT_PARTS for w in seconds.tolist()]
            part[at] = np.array(split, dtype=np.int32)[where]
        order = np.lexsort([*reversed(each[1:]), part, each[0]])
        first, part = each[0][order], part[order]
        text = pa.array(names, pa.binary())
        rests = [text.take(pa.array(w[order])) for w in each[1:]] or [pa.array([b""] * len(keys), pa.binary())]
        lines = pc.binary_join_element_wise(*rests, b" ")
        edges = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        ends = pa.array(np.append(edges, len(keys)).astype(np.int32))
        self.clear()
        return pa.RecordBatch.from_arrays(
            [text.take(pa.array(first[edges])).cast(pa.string()), pa.array(part[edges]),
             pc.binary_join(pa.ListArray.from_arrays(ends, lines), b"\n").cast(pa.string()),
             pa.ListArray.from_arrays(ends, pa.array(counts[order]))], RUN_COLUMNS)




def count_phrases(docs: DataFrame, length: int, known: np.ndarray | None, hot: frozenset[bytes]) -> DataFrame:
    """``lang, phrase, n`` for the phrases of ``length`` words; for single words, the phrase '' has their total.

    ``docs`` has ``lang`` and ``text``. With a filter ``known``, phrases with a part that is not
    frequent are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, hot))

    def of_language(lang: str, runs: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(runs)), *runs.columns], ["lang", *RUN_COLUMNS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, HatTrie] = {}

        def spill() -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                runs = trie.runs()
                for at in range(0, len(runs), RUNS_AT_ONCE):
                    yield of_language(lang, runs.slice(at, RUNS_AT_ONCE))

        for part in (part for rows in batches for part in parts(rows, "text")):
            texts = defaultdict(list)
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                texts[lang].append(text.encode())
            for lang, own in texts.items():
                trie = tries.get(lang) or tries.setdefault(lang, HatTrie(length, *shared.value))
                words = BREAK.join(own).translate(PIECES).replace(BREAK, b" \xff ").split()
                trie.total += len(words) - words.count(BREAK)
                for at in range(0, len(words), WORDS_AT_ONCE):
                    trie.add(words[at:at + WORDS_AT_ONCE + length - 1])
                    if trie.full() or sum(t.size for t in tries.values()) > ENTRIES:
                        yield from spill()
        yield from spill()
        if length == 1:
            for lang, trie in tries.items():
                total = [pa.array([x], kind) for x, kind in (("", None), (0, pa.int32()), ("", None), ([trie.total], None))]
                yield of_language(lang, pa.RecordBatch.from_arrays(total, RUN_COLUMNS))

    counted = docs.where("text is not null").select("lang", "text").mapInArrow(
        count, "lang string, first string, part int, rests string, counts array<bigint>")
    runs = counted.repartition("lang", "first", "part")
    each = runs.select("lang", "first", "part", F.explode(F.arrays_zip(F.split("rests", "\n").alias("rest"), F.col("counts").alias("n"))).alias("e"))
    sums = each.groupBy("lang", "first", "part", "e.rest").agg(F.sum("e.n").alias("n"))
    return sums.select("lang", F.when(F.col("rest") == "", F.col("first")).otherwise(F.concat_ws(" ", "first", "rest")).alias("phrase"), "n")


def frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for each frequent phrase, at the place that :func:`slots` gives it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [p.encode().split(b" ") for p in batch.column(0).to_pylist()]
            if words:
                found = slots([word_hashes(list(w)) for w in zip(*words, strict=True)])
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["slot"])

    bits = phrases.select("phrase").mapInArrow(place, "slot bigint").groupBy(F.expr("slot div 32").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 32))")).alias("bits")).toArrow()
    words = np.zeros(1 << FILTER_BITS - 5, dtype="<u4")
    words[bits.column(0).to_numpy()] = bits.column(1).to_numpy().astype("<u4")
    return words.view(np.uint8)


def scored(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``l, r, score``: the counts on both sides of the cut at which a phrase holds together least."""
    words = F.size(F.split("phrase", " "))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), words - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"),
        "right": F.expr("substring(phrase, length(substring_index(phrase, ' ', cut)) + 2)")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals of 38 digits hold these products for counts up to 10 to the power of 15.
    score = F.expr("(cast(1000000 as decimal(7)) * (cast(a as decimal(15)) * cast(a as decimal(15))))"
                   " div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"), F.first("a").alias("a"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def ranked(phrases: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` phrases of each language with their ``rank``; parts of a language are ranked before the whole."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= limit)
    whole = Window.partitionBy("lang").orderBy(*order)
    return best.withColumn("rank", F.row_number().over(whole).cast("bigint")).where(F.col("rank") <= limit)


def collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, limit: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The best phrases of two and three words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs without white space, in lower case for A-Z; no phrase reaches over punctuation or
    a line break. A phrase that occurs ``a`` times, ``least`` at least, is cut in two where its parts,
    with ``l`` and ``r`` occurrences, speak least for it; its score is a million times a * a / (l * r),
    rounded down. Phrases of which ``inside_percent`` of the occurrences or more lie in one longer phrase
    are left out. ``n`` is the number of words in the language. Texts without a language count as
    ``und``; null and empty texts have no words. Repeated rows count each time, and other columns are
    not read.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    known, hot, levels = None, frozenset(), []
    for length in range(1, MOST_WORDS + 1):
        counts = count_phrases(docs, length, known, hot)
        found = written(counts.where((F.col("n") >= least) | (F.col("phrase") == "")), f"phrases-{length}")
        levels.append(found.where("phrase <> ''"))
        if length == 1:
            totals = found.where("phrase = ''").select("lang", F.col("n").alias("words"))
            every = totals.agg(F.sum("words")).first()[0] or 0
            hot = frozenset(p.encode() for (p,) in levels[0].where(F.col("n") * HOT_SHARE > every).select("phrase").collect())
        if length < MOST_WORDS:
            known = frequent_filter(levels[-1])
    best = []
    for length, found in enumerate(levels[1:], 2):
        candidates = found.withColumnRenamed("n", "a")
        if length < MOST_WORDS:
            longer = levels[length].withColumn("inner", F.explode(F.array(*_ends("phrase"))))
            most = longer.groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("n").alias("inside"))
            candidates = candidates.join(most, ["lang", "phrase"], "left").where(
                F.coalesce(F.col("inside") * 100 < F.col("a") * inside_percent, F.lit(True))).drop("inside")
        best.append(scored(candidates, levels[0] if length == 2 else levels[0].union(levels[1])))
    found = ranked(best[0].union(best[1]), limit)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def _ends(phrase: str) -> list[Column]:
    """A phrase without its last word, and without its first."""
    return [F.regexp_replace(phrase, " [^ ]*$", ""), F.regexp_replace(phrase, "^[^ ]* ", "")]
