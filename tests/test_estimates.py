"""Estimates, clusters and final water alerts, held against plain computations over all readings."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sensorium.operators import health as H
from sensorium.operators import windows as W
from sensorium.operators.readings import decode_readings
from sensorium.plans import core, jobs, reports
from sensorium.sources.tables import Tables
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def readings(spark, small):
    rows = core.decoded_readings(spark, small).collect()
    return [r for r in rows if r["value"] is not None and math.isfinite(r["value"])]


def near_rank(values: list[float], q: float, found: float) -> bool:
    """Whether ``found`` is one of the sorted ``values``, at most 1 % of the ranks from the quantile."""
    first, last, rank = bisect_left(values, found) + 1, bisect_right(values, found), math.ceil(q * len(values))
    return first <= last and first - 0.01 * len(values) <= rank <= last + 0.01 * len(values)


def test_value_quantiles_by_type(spark, small, readings):
    values = defaultdict(list)
    for r in readings:
        if r["type"] in ("gas", "battery", "temp", "humidity", "water", "power"):
            values[r["type"]].append(r["value"])
    got = {r["type"]: r for r in reports.approx_value_quantiles_by_type(spark, small).collect()}
    assert {t: r["n"] for t, r in got.items()} == {t: len(v) for t, v in values.items()}
    for t, r in got.items():
        assert all(near_rank(sorted(values[t]), q, r[c]) for q, c in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")))


def test_threshold_recommendations(spark, small, readings):
    values = defaultdict(list)
    for r in readings:
        if r["type"] in ("gas", "battery") and r["gatewayID"] is not None:
            values[r["gatewayID"], r["type"]].append(r["value"])
    got = {(r["gatewayID"], r["type"]): r for r in reports.threshold_recommendations(spark, small).collect()}
    assert {k: r["n"] for k, r in got.items()} == {k: len(v) for k, v in values.items() if len(v) >= 20} and got
    assert all(near_rank(sorted(values[k]), 0.99 if k[1] == "gas" else 0.01, r["suggested"]) for k, r in got.items())


def test_clusters_have_settled(spark, small):
    """Each gateway belongs to the nearest centre, and each centre is the mean of its gateways."""
    rows = reports.gateway_location_clusters(spark, small).collect()
    centres = {r["cluster"]: (r["center_lat"], r["center_lon"]) for r in rows}
    members = defaultdict(list)
    for r in rows:
        place = (r["latitude"], r["longitude"])
        members[r["cluster"]].append(place)
        assert math.isclose(r["distance"], min(math.dist(place, c) for c in centres.values()), abs_tol=1e-9)
    assert len(rows) == len({r["gatewayID"] for r in rows}) > len(centres) > 1
    for k, places in members.items():
        assert math.dist(centres[k], [sum(x) / len(places) for x in zip(*places)]) < 1e-3


def test_final_water_alerts(spark, small):
    """Every window that ended ten minutes before the newest reading comes once, with its whole total."""
    timed = decode_readings(Tables(spark, small).messages(), carry=("kafka_ts",))
    kept = H.with_skew(timed).where(F.col("skew_ms") <= H.FUTURE_SKEW_MS)
    closed = kept.agg(F.max("ts")).first()[0] - timedelta(minutes=10)
    want = W.window_totals(kept).where((F.col("value_sum") > W.water_threshold()) & (F.col("window_end") <= F.lit(closed)))
    got = jobs.water_alert_append_job(spark, small)
    assert spark_rows(got) == spark_rows(want, got.columns) and want.count()
