"""Find benchmark items inside corpus documents, also reworded ones, by latent semantic search.

Benchmark items are cut into passages and weighted by TF-IDF, with document frequencies from
the whole corpus. A randomised singular value decomposition, summed over partitions, gives a
latent space. Windows of every document are compared with the passages by cosine there; short
items have narrower windows, in which other words can't drown them. What comes close is kept only
if the words of the item, and those of its ending, which holds the answer, occur in the document
in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.batches import parts, text_test
from sensorium.llm.words import words_of



@dataclass(frozen=True)
class Scale:
    """How items of up to ``most_words`` are looked for: in windows of ``window`` words, every ``stride`` words.

    A window is looked at if it has ``least_known`` words of the benchmark, and comes close to an item with
    ``least_cosine``; beside a short item, other words weigh more. An item needs the share ``least_common``
    of its words in order, within ``margin`` times its length around the window.
    """

    most_words: float
    window: int
    stride: int
    least_known: int
    least_cosine: float
    least_common: float
    margin: int


#: Every item of a scale lies in one of its windows whole, or fills one of them.
SCALES = (Scale(12, 16, 4, 5, 0.05, 0.9, 0), Scale(float("inf"), 24, 8, 8, 0.35, 0.7, 1))
#: Words are hashed to this many features, which bounds the latent basis on the driver.
FEATURES, DIMENSIONS, POWER_ROUNDS = 1 << 14, 96, 2
#: So many benchmark passages at a time are sent to all tasks; more take further passes over the documents.
PASSAGES_AT_ONCE = 4_000
#: Share of an item's ending that must be there, and length that the latent space must keep of a passage.
LEAST_ANSWER, LEAST_KEPT = 0.5, 0.7
#: Shorter items say too little to be recognised.
LEAST_WORDS = 5
#: Words of a passage of the benchmark, and of a segment of a document.
PASSAGE, SEGMENT = 24, 1024


def passages(words: list[bytes]) -> list[list[bytes]]:
    """Overlapping passages that cover all words; a short text is one passage."""
    last = max(0, len(words) - PASSAGE)
    return [words[s:s + PASSAGE] for s in sorted({*range(0, last, PASSAGE // 2), last})]


def common_words(item: list[bytes], region: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    masks: dict[bytes, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in region:
        hit = row & masks.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many documents each word of the vocabulary occurs, and how many documents there are."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = {}
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0).to_pylist():
                for word in known.value.intersection(words_of(text)):
                    found[word] = found.get(word, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array([None, *found], pa.binary()), pa.array([rows, *found.values()])],
                                         ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n")).collect()
    counts = {word and bytes(word): n for word, n in rows}
    return counts, counts.pop(None, 0) or 0


def feature(word: bytes) -> int:
    return crc32(word) % FEATURES


class Space:
    """Word weights and the latent basis; maps passages to unit vectors."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights, self.basis = weights, np.empty((FEATURES, 0))

    def sparse(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Features and TF-IDF weights of a passage, scaled to length one."""
        known = [w for w in words if w in self.weights]
        at, place = np.unique([feature(w) for w in known], return_inverse=True)
        values = np.bincount(place, [self.weights[w] for w in known], minlength=len(at))
        return at.astype(np.int64), values / (np.linalg.norm(values) or 1)

    def latent(self, words: list[bytes]) -> np.ndarray:
        """What the latent space keeps of a passage; its length is at most one."""
        at, values = self.sparse(words)
        return values @ self.basis[at]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def fit_space(items: DataFrame, weights: dict[bytes, float]) -> Space:
    """Randomised SVD of the TF-IDF matrix A of all benchmark passages.

    Each round multiplies the basis by A'A: every task sums its own passages, Spark adds the
    sums by feature, and the driver makes the bounded result orthogonal again.
    """
    space = Space(weights)
    space.basis = np.random.default_rng(0).standard_normal((FEATURES, DIMENSIONS))
    for _ in range(POWER_ROUNDS + 1):
        shared = items.sparkSession.sparkContext.broadcast(space)

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((FEATURES, DIMENSIONS))
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    for passage in passages(words_of(text)):
                        at, values = shared.value.sparse(passage)
                        total[at] += np.outer(values, values @ shared.value.basis[at])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))],
                                             ["feature", "sums"])

        sums = items.select("text").mapInArrow(multiply, "feature bigint, sums array<double>")
        cells = sums.select("feature", F.posexplode("sums").alias("at", "x")).groupBy("feature", "at").agg(F.sum("x"))
        rows = cells.toArrow()
        product = np.zeros((FEATURES, DIMENSIONS))
        product[rows.column(0).to_numpy(), rows.column(1).to_numpy()] = rows.column(2).to_numpy()
        inner = space.basis.T @ product
        space.basis = np.linalg.qr(product)[0]
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    space.basis = (space.basis @ turn)[:, values > values.max() * 1e-9].astype(np.float32)
    return space


class Searcher:
    """A block of benchmark items, ready to be looked for in documents."""

    def __init__(self, items: list[tuple], space: Space):
        self.items = [(i, words_of(t)) for i, t in items]
        self.number = {w: i for i, w in enumerate(space.weights)}
        weights = np.fromiter(space.weights.values(), np.float32)
        words = weights[:, None] * space.basis[[feature(w) for w in space.weights]]
        self.latent = np.vstack([words, np.zeros_like(words[:1])])
        self.scales: list[tuple[Scale, np.ndarray, np.ndarray, np.ndarray]] = []
        fewest = 0.0
        self.least = np.zeros(len(self.items))
        for scale in SCALES:
            own = [k for k, (_, words) in enumerate(self.items) if fewest < len(words) <= scale.most_words]
            self.least[own] = [scale.least_common * len(self.items[k][1]) for k in own]
            fewest = scale.most_words
            if own:
                cut = [(k, p) for k in own for p in passages(self.items[k][1])]
                vectors = np.array([space.latent(p) for _, p in cut], dtype=np.float32)
                # The latent space says nothing about a passage of which it keeps little; words alone decide then.
                least = np.where(np.linalg.norm(vectors, axis=1) >= LEAST_KEPT, scale.least_cosine, -1)
                self.scales.append((scale, np.array([k for k, _ in cut]), unit(vectors), least))
        sizes = [len(words) for _, words in self.items]
        self.starts, self.longest = np.cumsum([0, *sizes[:-1]]), max(sizes)
        self.item_words = np.array([self.number[w] for _, words in self.items for w in words])
        self.present = np.zeros(len(self.number) + 1, dtype=bool)

    def possible(self, ids: np.ndarray) -> np.ndarray:
        """For each item, whether enough of its words occur among these, in any order."""
        self.present[ids] = True
        self.present[-1] = False
        counts = np.add.reduceat(self.present[self.item_words], self.starts, dtype=np.int64)
        self.present[ids] = False
        return counts >= self.least

    def search(self, text: str | None) -> dict[int, tuple[float, float]]:
        """Items that the text holds, by position in the block: best cosine and share of common words.

        The text is worked through in segments. Items that can't be there, for want of words, are left out.
        """
        words, found = words_of(text), {}
        ids = np.fromiter(map(self.number.get, words, repeat(len(self.number))), np.int64, len(words))
        for start in range(0, len(ids), SEGMENT):
            near = ids[max(0, start - self.longest):start + SEGMENT + PASSAGE + self.longest]
            possible = self.possible(near)
            if possible.any():
                for scale, owner, vectors, least in self.scales:
                    some = np.flatnonzero(possible[owner])
                    if len(some):
                        own = ids[start:start + SEGMENT + scale.window - scale.stride]
                        self.compare(words, start, own, scale, owner[some], vectors[some].T, least[some], found)
        return found

    def compare(self, words: list[bytes], begin: int, ids: np.ndarray, scale: Scale, owner: np.ndarray,
                vectors: np.ndarray, least: np.ndarray, found: dict) -> None:
        """Compare the windows of a segment with passages in the latent space, and confirm what comes close."""
        # Windows consist of whole strides, so each word is looked up once for all its windows.
        per_window = scale.window // scale.stride
        cut = np.full(max(per_window, -(-len(ids) // scale.stride)) * scale.stride, len(self.number))
        cut[:len(ids)] = ids
        cut = cut.reshape(-1, scale.stride)
        ones = np.ones(per_window, dtype=np.int64)
        starts = np.flatnonzero(np.convolve((cut < len(self.number)).sum(axis=1), ones, "valid") >= scale.least_known)
        if len(starts):
            sums = self.latent[cut].sum(axis=1)
            cosine = unit(sum(sums[starts + i] for i in range(per_window))) @ vectors
            for row, column in np.argwhere(cosine >= least).tolist():
                self.confirm(words, begin + int(starts[row]) * scale.stride, int(owner[column]), float(cosine[row, column]), scale, found)

    def confirm(self, words: list[bytes], start: int, which: int, cosine: float, scale: Scale, found: dict) -> None:
        """Note an item if its words, and those of its ending, occur in order around a window."""
        item = self.items[which][1]
        around = scale.margin * len(item)
        near = words[max(0, start - around):start + scale.window + around]
        if sum(map(set(near).__contains__, item)) < scale.least_common * len(item):
            return  # too few of its words are there in any order
        share, answer = common_words(item, near) / len(item), item[-max(4, len(item) // 4):]
        if share >= scale.least_common and common_words(answer, near) >= LEAST_ANSWER * len(answer):
            best = found.get(which, (0.0, 0.0))
            found[which] = (max(best[0], cosine), max(best[1], share))


def searchers(docs: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast[Searcher]]:
    """A searcher for each block of the benchmark, with word weights counted over all of ``docs``.

    A block holds about ``PASSAGES_AT_ONCE`` passages, so what is sent to the tasks stays bounded.
    """
    items = benchmark.where("text is not null").dropDuplicates()
    size = items.agg(F.sum(F.length("text") / PASSAGE + 1)).first()[0] or 0
    blocks = math.ceil(size / PASSAGES_AT_ONCE)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(i, t) for i, t in own.collect() if len(words_of(t)) >= LEAST_WORDS]
        if rows:
            vocabulary = {w for _, text in rows for w in words_of(text)}
            counts, total = document_frequencies(docs, vocabulary)
            weights = {w: 1 + max(0.0, math.log((total + 1) / (counts.get(w, 0) + 0.5))) for w in sorted(vocabulary)}
            yield docs.sparkSession.sparkContext.broadcast(Searcher(rows, fit_space(own, weights)))


def _plain(df: DataFrame, key: str, text: str, name: str) -> DataFrame:
    return df.select(F.col(key).alias(name), F.col(text).cast("string").alias("text"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, cosine, common`` for every document and benchmark item that it holds.

    ``common`` is the share of the item's words found in order: 0.7 at least, and 0.9 for items of up to
    12 words. Whole texts are searched; an item
    is reported once per document row. Null and empty texts hold nothing, items of fewer than
    five words are not looked for, and an empty benchmark gives no rows. Repeated rows and null
    ids are searched like any other; other columns are not read.
    """
    docs = _plain(docs, id_col, text_col, "doc_id")
    items = _plain(benchmark, item_col, item_text_col, "item_id")
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, cosine double, common double")

    def search_with(searcher: Broadcast[Searcher]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = searcher.value.items
            for part in chain.from_iterable(parts(batch, "text") for batch in batches):
                hits = [(at, items[k][0], *scores) for at, text in enumerate(part.column(1).to_pylist())
                        for k, scores in searcher.value.search(text).items()]
                if hits:
                    at, *found = (list(x) for x in zip(*hits, strict=True))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), *map(pa.array, found)],
                                                     ["doc_id", "item_id", "cosine", "common"])
        return docs.mapInArrow(search, schema)

    return reduce(DataFrame.union, map(search_with, searchers(docs, items)),
                  docs.sparkSession.createDataFrame([], schema))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, in which :func:`find_benchmark_items` finds nothing."""
    plain, items = _plain(docs, id_col, text_col, "doc_id"), _plain(benchmark, item_col, item_text_col, "item_id")
    for searcher in searchers(plain, items):
        def clean(searcher=searcher):
            return lambda texts: [not searcher.value.search(t) for t in texts]
        docs = docs.where(text_test(F.col(text_col), clean))
    return docs
