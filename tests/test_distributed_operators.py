"""Operators that spread series, places or days over tasks, against plain computations of the same thing."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from sensorium.operators import sequences as S
from sensorium.operators import windows as W
from sensorium.operators.health import plausible_clock, with_skew
from sensorium.operators.readings import decode_readings
from sensorium.operators.selection import exact_medians
from sensorium.plans import core, jobs, reports
from sensorium.session import work_path
from sensorium.sources.tables import Tables
from tests.helpers import spark_rows

HOUR, DAY = 3_600_000, 86_400_000
START = 1_769_904_000_000


@pytest.mark.parametrize("most", [4, 1 << 16])
def test_medians_of_long_series(spark, most):
    rnd = random.Random(1)
    series = {"one": [3.5], "two": [1.0, 2.0], "many": [rnd.gauss(0, 50) for _ in range(301)], "same": [7.0] * 40,
              "few": [float(rnd.randint(0, 5)) for _ in range(100)], "wild": [1e300, -1e300, 1e-9, 5.0, 6.0, 1e12, 8.0, -3.0]}
    df = spark.createDataFrame([(k, v) for k, values in series.items() for v in [*values, None]], "s STRING, v DOUBLE")
    got = {r["s"]: r["median"] for r in exact_medians(df, ["s"], "v", most).collect()}
    assert got == {k: statistics.median(v) for k, v in series.items()}


def test_medians_sum_up_the_counted_values_once(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "s STRING, v DOUBLE")
    assert optimized(exact_medians(df, ["s"], "v")).count("Aggregate") == 1


def test_level_shifts_equal_plain_sums(spark):
    rnd = random.Random(2)
    series = {f"s{i}": [rnd.gauss(20 + (i % 3) * (k > 30 + i), 1) for k in range(rnd.randint(2, 90))] for i in range(12)} | {"flat": [5.0] * 20}
    rows = [(s, START + k * 5 * HOUR, v) for s, values in series.items() for k, v in enumerate(values)]
    got = {r["s"]: r for r in S.level_shifts(spark.createDataFrame(rows, "s STRING, t BIGINT, v DOUBLE"), ["s"], "t", "v").collect()}
    want = {}
    for s, values in series.items():
        n, mean, std = len(values), statistics.fmean(values), statistics.pstdev(values)
        sums = [(abs(sum(values[:k]) - k * mean), -k) for k in range(1, n)]
        if std and max(sums)[0] / (std * n ** 0.5) > 1.358:
            want[s] = -max(sums)[1]
    assert got.keys() == want.keys() and want
    for s, k in want.items():
        assert (got[s]["readings"], got[s]["shift_ts"]) == (len(series[s]), START + k * 5 * HOUR)
        assert math.isclose(got[s]["mean_before"], statistics.fmean(series[s][:k]))
        assert math.isclose(got[s]["mean_after"], statistics.fmean(series[s][k:]))


def km(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def places(spark, rnd, n):
    """Made-up places in a few towns, one of them on the date line and one at a pole."""
    towns = [(52.5, 13.4), (-17.0, 179.99), (89.95, 0.0), (0.1, -60.0)]
    found = {}
    for i in range(n):
        lat, lon = rnd.choice(towns)
        spread = 0.2 if lat < 80 else 180
        lon = (lon + rnd.uniform(-spread, spread) + 180) % 360 - 180
        found[f"g{i}"] = (min(90.0, lat + rnd.uniform(-0.2, 0.2)), lon)
    return found, spark.createDataFrame([(g, *p) for g, p in found.items()], "gatewayID STRING, latitude DOUBLE, longitude DOUBLE")


def rows_moved(plan) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return rows_moved(plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    below = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(rows_moved(below.apply(i)) for i in range(below.size()))


def made_readings(spark, rows):
    df = spark.createDataFrame(rows, "gatewayID STRING, deviceID STRING, type STRING, event_ts BIGINT, value DOUBLE")
    return df.withColumn("ts", F.timestamp_millis("event_ts"))


def test_water_alerts_with_presence(spark, small):
    """The stream, in several batches, equals one computation, which equals plain counting."""
    records = Tables(spark, small).messages()
    readings = with_skew(decode_readings(records, carry=("kafka_ts",))).where(plausible_clock())
    want = W.alerts_with_presence(W.presence_slots(readings))
    motions = defaultdict(list)
    for r in readings.where("type = 'motion' AND value > 0 AND NOT isnan(value)").collect():
        motions[r["gatewayID"]].append((r["ts"], r["event_ts"]))
    for r in want.collect():
        near = [t for at, t in motions[r["gatewayID"]] if r["gatewayID"] and r["window_start"] - timedelta(hours=1) <= at < r["window_end"]]
        assert (r["motions"], r["last_motion_ts"]) == (len(near), max(near, default=None))
    folder = work_path(spark, "presence")
    records.repartition(4, "kafka_offset").write.parquet(f"{folder}/sensor_messages.parquet")
    spark.conf.set(jobs.FILES_PER_BATCH, 1)
    got = jobs.water_alert_presence_job(spark, folder)
    spark.conf.unset(jobs.FILES_PER_BATCH)
    assert spark_rows(got) == spark_rows(want, got.columns) and want.count()


def test_scans_and_simple_streams(spark, small):
    """Queries that hand on a table or group it once, against the tables themselves."""
    tables = Tables(spark, small)
    assert spark_rows(core.settings_scan(spark, small)) == spark_rows(tables.settings())
    assert spark_rows(core.profile_scan(spark, small)) == spark_rows(tables.profiles().drop("deviceList"))
    assert spark_rows(jobs.stream_source(spark, small)) == spark_rows(tables.messages())
    decoded = core.decoded_readings(spark, small).collect()
    water = [r for r in decoded if r["type"] == "water" and r["ts"]]
    assert core.water_readings(spark, small).count() == len(water) > 0
    for r in core.event_time(spark, small).where("ts IS NOT NULL").collect():
        assert r["ts_text"] == r["ts"].strftime("%Y-%m-%d %H:%M:%S") or r["ts"].year < 1000
    seen = Counter((r["gatewayID"], r["deviceID"], r["type"]) for r in decoded if r["event_ts"] is not None)
    for r in jobs.stream_device_last_seen(spark, small).collect():
        own = [x["event_ts"] for x in decoded if (x["gatewayID"], x["deviceID"], x["type"]) == r[:3] and x["event_ts"] is not None]
        assert (r["readings"], r["last_event_ts"]) == (seen[r[:3]], max(own))
    quality = jobs.stream_record_quality(spark, small).groupBy("status").agg(F.sum("records")).collect()
    landed = jobs.readings_landing(spark, small).groupBy("status").count().collect()
    assert sorted(map(tuple, quality)) == sorted(map(tuple, landed))
    leaks, sessions = reports.water_flow_leaks(spark, small), reports.water_sessions(spark, small).collect()
    long = [s for s in sessions if s["session_end"] - s["session_start"] >= timedelta(minutes=5) and s["readings"] >= 100]
    assert leaks.count() == len(long)
    daily = Counter()
    for r in water:
        daily[r["gatewayID"], r["ts"].date()] += r["gatewayID"] is not None
    got = {(r["gatewayID"], r["day"]): r["readings"] for r in reports.water_usage_daily_gateway(spark, small).collect()}
    assert got == {k: n for k, n in daily.items() if n}


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_typed_fields_are_read_once(spark, small):
    """Sessions name the event time many times; its text is checked once, and so is that of the value."""
    assert optimized(reports.water_flow_leaks(spark, small)).count("RLIKE") <= 3


@pytest.mark.parametrize("report", [reports.series_reporting_rate, reports.anomaly_model_scores])
def test_reports_of_many_passes_decode_once(spark, small, report):
    assert "RLIKE" not in optimized(report(spark, small))
