"""Learn from labelled documents how good a text is, and score every document.

A text becomes a few statistics. Random Fourier features of these approximate a Gaussian
kernel; the normal equations of a ridge regression on them are summed partition by partition.
Isotonic calibration on other labelled documents turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.batches import map_texts
from sensorium.sources.stores import written

FEATURES, RIDGE, SEED = 256, 1e-3, 7
#: Raw scores are calibrated in this many equal steps between -1 and 2.
STEPS = 600
#: One labelled document in so many is kept for the calibration.
CALIBRATION_SHARE = 4
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&<>=@^~_\\", b"|", b"\"'()[]{}/-+", b" ", b"\n")
IS_CLASS = np.array([[b in c for b in range(256)] for c in CLASSES], dtype=np.float64).T
STATISTICS = len(CLASSES) + 7


def statistics(text: str | None) -> np.ndarray:
    """Shares of character classes, repetition, and lengths of words and lines."""
    data = (text or "").encode()
    words, size = data.split(), max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ IS_CLASS / size
    n, lines = max(1, len(words)), data.split(b"\n")
    counts = Counter(words)
    twice = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    top = counts.most_common(1)[0][1] / n if n > 20 else 0.0
    return np.concatenate([np.sqrt(shares), [
        np.log1p(len(words)), len(data) / n / 10, twice, top, len(counts) / n ** 0.9,
        1 - len(set(lines)) / len(lines), np.log1p(n / len(lines))]])


class Kernel:
    """Scaling of the statistics and their random Fourier features, the first of them constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.maximum(spread, 1e-3)
        self.turns = random.standard_normal((len(mean), FEATURES)) / np.sqrt(len(mean))
        self.shifts = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.turns + self.shifts) * np.sqrt(2 / FEATURES)
        return np.hstack([np.ones((len(rows), 1)), waves])


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def fit_ridge(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Weights from ``stats`` and ``label``: tasks sum their products, Spark adds the sums cell by cell."""
    width = FEATURES + 2

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            both = np.hstack([kernel(matrix(batch.column(0))), labels[:, None]])
            total += both.T @ both
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width ** 2)), pa.array(total.ravel())], ["cell", "x"])

    cells = rows.select("stats", "label").mapInArrow(multiply, "cell bigint, x double").groupBy("cell").agg(F.sum("x"))
    table, total = cells.toArrow(), np.zeros(width ** 2)
    total[table.column(0).to_numpy()] = table.column(1).to_numpy()
    total = total.reshape(width, width)
    penalty = np.diag(np.append(1e-9, np.full(FEATURES, RIDGE * max(1.0, total[0, 0]))))
    return np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])


def isotonic(good: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """Rising shares of good rows per step that fit best (pool adjacent violators); empty steps take their neighbours'."""
    blocks: list[list[float]] = []
    for i in np.flatnonzero(all_):
        blocks.append([good[i], all_[i], i])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], last[2]]
    # One row of each label beside the data keeps the ends off certainty.
    shares = [(g + 0.5) / (n + 1) for g, n, _ in blocks]
    ends = [b[2] for b in blocks]
    starts = [np.flatnonzero(all_)[0], *(e + 1 for e in ends[:-1])]
    knots = [x for pair in zip(starts, ends, strict=True) for x in pair]
    return np.interp(np.arange(len(all_)), knots, np.maximum.accumulate(np.repeat(shares, 2)))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every document: the probability that its label would be 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1) of the documents to learn from; rows with a
    null are left out. All of them are used, three in four for the regression and the rest for the
    calibration. With no usable label every score is 0.5. Null and empty texts are scored by their
    statistics like any other. Repeated rows and null ids keep one result row each; other columns
    are not read.
    """
    def prepare():
        return lambda texts: {"stats": pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))}

    stats = written(map_texts(docs, id_col, text_col, "stats array<double>", prepare), "text-statistics")
    labels = labels.select("doc_id", F.col("label").cast("double")).where("label is not null").dropDuplicates(["doc_id"])
    known = written(stats.join(labels, "doc_id").select("stats", "label", (
        F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0).alias("check")), "labelled")
    fit = known.where("not check")
    parts = [f(F.col("stats")[k]) for f in (F.avg, F.stddev_pop) for k in range(STATISTICS)]
    moments = np.array(fit.agg(*parts).first(), dtype=object)
    if moments[0] is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    kernel = Kernel(*moments.astype(float).reshape(2, -1))
    weights = fit_ridge(fit, kernel)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = kernel(matrix(batch.column(1))) @ weights
            steps = np.clip((raw + 1) / 3 * STEPS, 0, STEPS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(steps)], ["id", "step"])

    checked = known.where("check").select("label", "stats").mapInArrow(step, "id double, step bigint")
    good, all_ = np.zeros(STEPS), np.zeros(STEPS)
    for at, n_good, n in checked.groupBy("step").agg(F.sum("id"), F.count("*")).collect():
        good[at], all_[at] = n_good, n
    curve = isotonic(good, all_) if all_.any() else np.clip(np.linspace(-1, 2, STEPS), 0, 1)
    id_type = stats.schema["doc_id"].dataType.simpleString()
    steps = stats.mapInArrow(step, f"id {id_type}, step bigint")
    return steps.select(F.col("id").alias("doc_id"), F.get(F.lit(curve.tolist()), F.col("step").cast("int")).alias("score"))
