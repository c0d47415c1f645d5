"""Decide for every document whether it is worth keeping, by rules and by its n-grams.

Two plain rules reject very short and self-repeating texts. Every other text is scored by a
log-likelihood ratio: how much likelier are its hashed byte n-grams in a trusted collection
than in the raw corpus, per n-gram. N-grams of boilerplate, tables and symbol soup are common
in the raw corpus and rare in the trusted one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.batches import map_texts, text_test

GRAM = 4
#: N-grams share this many counters; the driver holds one number for each.
BUCKETS = 1 << 14
BLOCK = 1 << 20
#: Size of the filter that finds the trusted documents: under 30 MB in a task's memory. One in ten others passes
#: at 1.7 million ids.
FILTER_WORDS = 1 << 18
#: Texts whose mean log-ratio is lower are rejected.
LEAST_SCORE = -0.35
LEAST_WORDS, MOST_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8
SPACE, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"


def gram_buckets(data: bytes) -> Iterator[np.ndarray]:
    """Bucket of every run of ``GRAM`` bytes, in blocks."""
    values = np.frombuffer(data, dtype=np.uint8)
    for start in range(0, len(values) - GRAM + 1, BLOCK):
        block = values[start:start + BLOCK + GRAM - 1].astype(np.uint32)
        grams = block[:len(block) - GRAM + 1].copy()
        for k in range(1, GRAM):
            grams |= block[k:len(block) - GRAM + 1 + k] << np.uint32(8 * k)
        yield (grams * np.uint32(2654435761)) >> np.uint32(18)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``REPEAT_WINDOW`` words which the text has twice or more."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    quick = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    mixed = quick[:n].copy()
    for k in range(1, REPEAT_WINDOW):
        mixed = mixed * 0x5851F42D4C957F2D + quick[k:n + k]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():
        return 0  # equal windows would have equal sums
    names = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids, width = np.fromiter(map(names.__getitem__, words), dtype=np.int64, count=len(words)), 1
    while width < REPEAT_WINDOW:  # number the windows of twice the width exactly
        ids = np.unique(ids[:-width] * (ids.max() + 1) + ids[width:], return_inverse=True)[1]
        width *= 2
    again = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + REPEAT_WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    return (len(words), len(text) - len(data) + len(data.translate(None, SPACE)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's n-grams occur in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for grams in gram_buckets((text or "").encode()):
                    totals += np.bincount(grams, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(BUCKETS)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def rows_of_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, without shuffling the texts of most others.

    A Bloom filter goes to all tasks: ``FILTER_WORDS`` numbers of 64 bits at most, however many ids there
    are. Only rows that pass it take part in the join, which then decides.
    """
    ids = ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    place = F.xxhash64("doc_id")
    word, bit = F.pmod(place, F.lit(FILTER_WORDS)), F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 58) as int))")
    bits = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    passed = docs.join(F.broadcast(bits), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")
    # The hint keeps texts from being sorted, and the cost per document the same at every size.
    return passed.join(ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi")


def gram_weights(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-ratio of every bucket between the trusted documents and the whole corpus.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has ``doc_id``. Every document is counted.
    Both sides are scaled to the trusted size and smoothed by one, so that n-grams that neither has say nothing.
    """
    good = gram_counts(rows_of_ids(docs, trusted))
    if not good.sum():
        return np.zeros(BUCKETS)
    raw = gram_counts(docs)
    return np.log((good + 1) / (raw * (good.sum() / raw.sum()) + 1))


class Judge:
    """Measures texts and decides on them, with the log-ratios of one corpus."""

    columns = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
               "score double, base_failed boolean, kept boolean")

    def __init__(self, weights: np.ndarray, least_score: float):
        self.weights, self.least_score = weights, least_score

    def score(self, text: str | None) -> float:
        total = n = 0
        for grams in gram_buckets((text or "").encode()):
            total, n = total + float(self.weights[grams].sum()), n + len(grams)
        return total / n if n else 0.0

    def __call__(self, texts: list) -> dict:
        found = [measures(t) for t in texts]
        scores = [self.score(t) for t in texts]
        failed = [m[0] < LEAST_WORDS or 100 * m[4] > MOST_REPEATED_PERCENT * m[0] for m in found]
        kept = [not f and s >= self.least_score for f, s in zip(failed, scores, strict=True)]
        names = [c.split(" ")[0] for c in self.columns.split(", ")]
        return dict(zip(names, [*map(list, zip(*found, strict=True)), scores, failed, kept], strict=True))


def _judge(docs: DataFrame, trusted: DataFrame, least_score: float, id_col: str, text_col: str):
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.sparkSession.sparkContext.broadcast(Judge(gram_weights(plain, trusted), least_score))


def judge_quality(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, score and verdict of every document.

    ``trusted`` names the ids (column ``doc_id``) of documents known to be good; without any,
    every score is 0 and only the rules decide. Returns ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, score, base_failed, kept``. Null and empty texts have no words and
    fail the rules. Repeated rows and null ids keep one result row each; other columns are not read.
    """
    judge = _judge(docs, trusted, least_score, id_col, text_col)
    return map_texts(docs, id_col, text_col, Judge.columns, lambda: judge.value)


def keep_good(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text :func:`judge_quality` keeps."""
    judge = _judge(docs, trusted, least_score, id_col, text_col)
    return docs.where(text_test(F.col(text_col), lambda: lambda texts: judge.value(texts)["kept"]))
