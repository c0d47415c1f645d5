"""Bucketed sequence operators against brute-force pandas versions on made-up series."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from sensorium.functions.timecols import MS_PER_DAY, MS_PER_HOUR
from sensorium.operators.sequences import previous_in_series, sessions, trailing_frame


def _series(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for s in ("a", "b", "c"):
        t = 1_770_000_000_000 + rnd.randint(0, MS_PER_DAY)
        for _ in range(n):
            t += rnd.choice([500, 2_000, 59_000, 61_000, 1_900_000, MS_PER_HOUR + 5, MS_PER_DAY])
            rows.append((s, t, float(rnd.randint(0, 3))))
    rows.append(("d", 5, 1.0))  # a series with one row
    return rows


def test_previous_in_series_crosses_buckets(spark):
    rows = _series()
    df = spark.createDataFrame(rows, "s STRING, t BIGINT, v DOUBLE")
    got = previous_in_series(df, ["s"], "t", carry=["v"], bucket_ms=MS_PER_HOUR).toPandas()
    pdf = pd.DataFrame(rows, columns=["s", "t", "v"]).sort_values(["s", "t"])
    pdf["prev_t"] = pdf.groupby("s")["t"].shift(1)
    pdf["prev_v"] = pdf.groupby("s")["v"].shift(1)
    merged = got.merge(pdf, on=["s", "t"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["prev_t"].fillna(-1) == merged["prev_t_want"].fillna(-1)).all()
    assert (merged["prev_v"].fillna(-1) == merged["prev_v_want"].fillna(-1)).all()


def test_previous_in_series_keeps_odd_rows(spark):
    """A series without a name, equal times told apart by a tiebreak, null values, and days without rows."""
    day = MS_PER_DAY
    rows = [(None, 1, 1, 1.0), (None, 1, 2, None), ("a", 5, 1, 7.0), (None, 3 * day, 1, 3.0), ("a", -1, 1, 8.0), (None, 2, 1, 2.0)]
    df = spark.createDataFrame(rows, "s STRING, t BIGINT, k INT, v DOUBLE")
    found = previous_in_series(df, ["s"], "t", ["k"], ["v"])
    assert found.columns == ["s", "t", "k", "v", "prev_t", "prev_v"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {
        (None, 1, 1): (1.0, None, None), (None, 1, 2): (None, 1, 1.0), (None, 2, 1): (2.0, 1, None), (None, 3 * day, 1): (3.0, 2, 2.0),
        ("a", -1, 1): (8.0, None, None), ("a", 5, 1): (7.0, -1, 8.0)}
    assert previous_in_series(df.where("false"), ["s"], "t").count() == 0


def test_previous_in_series_sorts_rows_once(spark):
    """One pass finds the last rows of the buckets, and one puts the rows in order."""
    df = spark.createDataFrame(_series(), "s STRING, t BIGINT, v DOUBLE")
    plan = previous_in_series(df, ["s"], "t", carry=["v"])._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("LogicalRDD"), plan.count("Join")) == (2, 0)


def test_sessions_match_gap_rule(spark):
    rows = _series(seed=5) + [("e", t, 1.0) for t in (0, 60_000, 120_001, 120_001)]
    df = spark.createDataFrame(rows, "s STRING, t BIGINT, v DOUBLE")
    got = sessions(df, ["s"], "t", 60_000, {"n": (F.sum, F.lit(1)), "v": (F.sum, F.col("v"))}).toPandas()
    pdf = pd.DataFrame(rows, columns=["s", "t", "v"]).sort_values(["s", "t"])
    gap = pdf.groupby("s")["t"].diff()
    pdf["session"] = (gap.isna() | (gap > 60_000)).cumsum()
    want = pdf.groupby("session").agg(s=("s", "first"), start=("t", "min"), end=("t", "max"), n=("t", "size"), v=("v", "sum"))
    assert sorted(got.itertuples(index=False, name=None)) == sorted(want.itertuples(index=False, name=None))


def test_trailing_frame_matches_brute_force(spark):
    rows = _series(seed=7)
    df = spark.createDataFrame(rows, "s STRING, t BIGINT, v DOUBLE")
    got = trailing_frame(df, ["s"], "t", MS_PER_HOUR, "v").toPandas().sort_values(["s", "t"])
    want = []
    for s, t, _ in sorted(rows):
        frame = [v for s2, t2, v in rows if s2 == s and t - MS_PER_HOUR <= t2 <= t]
        want.append((s, t, sum(frame) / len(frame), len(frame)))
    want = pd.DataFrame(want, columns=["s", "t", "mean", "n"]).sort_values(["s", "t"])
    assert list(got["frame_count"]) == list(want["n"])
    assert all(abs(a - b) < 1e-9 for a, b in zip(got["frame_mean"], want["mean"]))
