"""Lookups, estimates and models on small made-up tables with expected results written by hand."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from sensorium.operators import estimates as X
from sensorium.operators.enrich import to_message
from sensorium.operators.readings import decode_readings, reading_status
from sensorium.plans import core, jobs
from tests.helpers import spark_rows

HOUR, DAY = 3_600_000, 86_400_000
START = 1_770_000_000_000 - 1_770_000_000_000 % DAY


def test_decoding_is_strict_and_takes_the_first_of_a_repeated_name(spark):
    # Made-up payloads, several of them deliberately broken.
    cases = [
        ('{"value":1,"type":"gas","type":"temp","event_ts":1500,"event_ts":7}', 1.0, "gas", 1500, "incomplete"),
        ('{"value":null,"value":7}', None, None, None, "incomplete"),
        ('{"value":"50d","event_ts":"1500.7"}', None, None, 1500, "incomplete"),
        ('{"value":"0x1p3","event_ts":"1500d"}', None, None, None, "incomplete"),
        ('{"value":"-Infinity","event_ts":-1500.9}', float("-inf"), None, -1500, "incomplete"),
        ("{'value':1}", None, None, None, "unparsed"),
        ('{"value":1} x', None, None, None, "unparsed"),
        ('{"value":1},{"value":2}', None, None, None, "unparsed"),
        ('[{"value":1}]', None, None, None, "unparsed"),
        ('{"value":1}]', None, None, None, "unparsed"), ('{"value":1}] junk', None, None, None, "unparsed"),
        ('{"value":1},{"seal":"1"}] junk', None, None, None, "unparsed"),
        ('{"value":1,"diag":["]"]}', 1.0, None, None, "incomplete"),
        ('{"value":NaN}', None, None, None, "unparsed"),
        ("", None, None, None, "unparsed"), (None, None, None, None, "unparsed"),
        ('{"value":"41.5","type":"é ","deviceID":"d","gatewayID":"g","event_ts":0}', 41.5, "é ", 0, "ok"),
    ]
    rows = [(0, i, None if c[0] is None else c[0].encode()) for i, c in enumerate(cases)]
    messages = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, value BINARY")
    decoded = decode_readings(messages, with_payload=True).withColumn("status", reading_status())
    got = decoded.orderBy("kafka_offset").select("value", "type", "event_ts", "status").collect()
    assert [tuple(r) for r in got] == [(c[1], c[2], c[3], c[4]) for c in cases]


def test_messages_keep_values_and_leave_out_nulls(spark):
    df = spark.sql("SELECT 1.5D AS value, 'é \"q\"' AS type, CAST(NULL AS STRING) AS gone, "
                   "TIMESTAMP'2026-02-01 00:00:00.123456' AS at")
    message = json.loads(to_message(df).first()["message"])
    assert message == {"value": 1.5, "type": 'é "q"', "at": "2026-02-01T00:00:00.123456Z"}


def test_topic_sink_publishes_every_alert(spark, small):
    sent = jobs.topic_sink(spark, small).select("topic", "msg_key", F.from_json("message", jobs.J.ALERT_SCHEMA).alias("m"))
    assert sent.where("topic <> 'events' OR msg_key IS NOT NULL").count() == 0
    assert spark_rows(sent.select("m.*")) == spark_rows(core.threshold_alerts(spark, small))


def test_first_start_publishes_only_new_alerts(spark, small):
    alerts = jobs.alert_job_first_start(spark, small)
    assert spark_rows(alerts.drop("published")) == spark_rows(core.threshold_alerts(spark, small))
    times = alerts.join(jobs.Tables(spark, small).messages(), ["kafka_partition", "kafka_offset"])
    assert times.where((F.col("kafka_ts") >= jobs.FIRST_START) != F.col("published")).count() == 0
    assert {r["published"] for r in alerts.collect()} == {True, False}


def readings(spark, rows):
    schema = "gatewayID STRING, deviceID STRING, type STRING, event_ts BIGINT, value DOUBLE"
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({"ts": F.timestamp_millis("event_ts"), "kafka_partition": F.lit(0),
                           "kafka_offset": F.monotonically_increasing_id()})


def test_distinct_device_estimates_of_small_groups_are_close(spark):
    groups = spark.range(20_000 * 15).select(
        F.concat(F.lit("g"), F.col("id") % 20_000).alias("gatewayID"), F.concat(F.lit("zw-"), "id").alias("deviceID"),
        F.lit(START).alias("event_ts"), F.timestamp_millis(F.lit(START)).alias("ts"))
    estimates = X.approx_distinct_devices(groups)
    assert estimates.count() == 20_000
    assert estimates.where(F.abs(F.col("devices_est") - 15) > 0.05 * 15).count() == 0


def test_anomaly_model_scores_everything_and_sees_several_sensors_together(spark):
    rnd = random.Random(1)
    kinds = ("temp", "humidity", "gas", "power", "battery", "water")
    rows = [("g", t, t, START + h * HOUR, rnd.gauss(20, 1)) for h in range(400) for t in kinds]
    rows += [("g", t, t, START + 500 * HOUR, 23.2) for t in kinds]  # each a little high, all at once
    rows += [("thin", "temp", "temp", START, 20.0), (None, None, "odd", None, 5.0)]
    scored = X.anomaly_scores(readings(spark, rows))
    assert scored.where("score IS NULL").count() == 0 and scored.count() == len(rows)
    joint = scored.where(F.col("event_ts") == START + 500 * HOUR)
    assert joint.where("anomalous").count() == len(kinds)
    assert scored.where("anomalous").count() < 0.02 * len(rows) + len(kinds)


def test_forecast_continues_the_line_of_all_days(spark):
    rows = [("g", "d", "water", START + day * DAY, 10.0 + 2 * day) for day in range(20)] + [("g", "e", "water", START, 7.0)]
    got = {r["deviceID"]: (r["forecast_volume"], r["days_used"]) for r in X.water_usage_forecast(readings(spark, rows)).collect()}
    assert abs(got["d"][0] - 50) < 1e-6 and got["d"][1] == 20 and got["e"] == (7.0, 1)


def test_battery_line_reaches_zero(spark):
    rows = [("g", "d", "battery", START + day * DAY, 100.0 - day) for day in range(40)]
    forecast = X.battery_depletion(readings(spark, rows)).first()
    assert abs(forecast["slope_per_day"] + 1) < 1e-6 and abs(forecast["days_to_empty"] - 61) < 1e-6


def test_outliers_stand_out_from_their_series(spark):
    rows = [("g", "d", "temp", START + i, 20.0 + i % 5) for i in range(100)] + [("g", "d", "temp", START + 500, 90.0)]
    found = X.baseline_anomalies(readings(spark, rows)).collect()
    assert [(r["value"], r["median"], r["mad"]) for r in found] == [(90.0, 22.0, 1.0)]


def test_heaviest_devices_come_first(spark):
    rows = [("g", f"d{n}", "gas", START + i, 1.0) for n in range(30) for i in range(n + 1)]
    found = X.heavy_hitters(readings(spark, rows), k=3).collect()
    assert [r["deviceID"] for r in found] == ["d29", "d28", "d27"]
