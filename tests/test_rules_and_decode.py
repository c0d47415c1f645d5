"""Edge cases of the alert rules, the payload decoder and the water windows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorium.functions.rules import threshold_rule
from sensorium.operators.readings import decode_readings, landed_readings
from sensorium.operators.windows import water_alerts, window_totals

NAN = float("nan")

# type, value, threshold, minThreshold, maxThreshold, alert with skip, alert with zero
RULE_CASES = [
    ("gas", 51.0, 50.0, None, None, True, True),
    ("gas", 50.0, 50.0, None, None, False, False),
    ("gas", 1.0, None, None, None, False, True),
    ("gas", None, 50.0, None, None, False, False),
    ("gas", NAN, 50.0, None, None, False, False),
    ("gas", float("inf"), 50.0, None, None, True, True),
    ("battery", 19.0, 20.0, None, None, True, True),
    ("battery", 20.0, 20.0, None, None, False, False),
    ("battery", None, 20.0, None, None, False, True),
    ("battery", 5.0, None, None, None, False, False),
    ("battery", 5.0, NAN, None, None, False, False),
    ("temp", 9.0, None, 10.0, 30.0, True, True),
    ("temp", 10.0, None, 10.0, 30.0, False, False),
    ("temp", 30.0, None, 10.0, 30.0, False, False),
    ("temp", None, None, 10.0, 30.0, False, True),
    ("temp", 20.0, None, 30.0, 10.0, True, True),
    ("humidity", 71.0, None, 30.0, 70.0, True, True),
    ("humidity", 71.0, None, None, 70.0, False, True),
    ("humidity", 50.0, None, 30.0, None, False, True),
    ("humidity", 50.0, None, NAN, 70.0, False, False),
    ("water", 99.0, 1.0, 1.0, 1.0, False, False),
    ("Gas", 99.0, 50.0, None, None, False, False),
    ("temp ", 99.0, None, 10.0, 30.0, False, False),
]


@pytest.mark.parametrize("policy,position", [("skip", 5), ("zero", 6)])
def test_threshold_rules(spark, policy, position):
    schema = ("type STRING, value DOUBLE, threshold DOUBLE, minThreshold DOUBLE, "
              "maxThreshold DOUBLE, skip BOOLEAN, zero BOOLEAN")
    df = spark.createDataFrame(RULE_CASES, schema)
    got = [r["alert"] for r in df.select(threshold_rule(policy).alias("alert")).collect()]
    assert got == [case[position] for case in RULE_CASES]


# Made-up payloads for the test, covering the dirty shapes gateways send.
PAYLOADS = [
    (b'{"value":1.5,"event_ts":1500}', 1.5, 1500),
    (b'{"value":"1.5","event_ts":"1500"}', 1.5, 1500),
    (b'{"value":"abc","event_ts":"abc"}', None, None),
    (b'{"value":true,"event_ts":1500.7}', None, 1500),
    (b'{"Value":1,"event_ts":1500}', None, 1500),
    (b'{"value":1,"event_ts":1500', None, None),
    (b'[{"value":1,"event_ts":1500}]', None, None),
    (b"not json", None, None),
    (b"", None, None),
    (None, None, None),
    (b'{"value":0,"seq":1,"value":147.3,"event_ts":-1500.5}', 0.0, -1500),
    (b'{"value":"NaN"}', NAN, None),
    (b'{"value":"Infinity"}', float("inf"), None),
    (b'{"value":"n/a","event_ts":"1771234567890"}', None, 1771234567890),
]


def _messages(spark, payloads):
    rows = [(0, i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, value BINARY")


def test_decode_values_and_times(spark):
    decoded = decode_readings(_messages(spark, [p for p, _, _ in PAYLOADS]))
    got = {r["kafka_offset"]: r for r in decoded.collect()}
    assert len(got) == len(PAYLOADS)
    for i, (_, value, ts) in enumerate(PAYLOADS):
        v = got[i]["value"]
        if value is not None and math.isnan(value):
            assert v is not None and math.isnan(v)
        else:
            assert v == value, (i, v, value)
        assert got[i]["event_ts"] == ts, (i, got[i]["event_ts"], ts)


def test_decode_text_fields_and_seconds(spark):
    # A made-up payload with an escaped non-ASCII device id.
    payload = b'{"type":"temp ","deviceID":"\\u00e9t\\u00e9-1","gatewayID":"gw-1","event_ts":1999}'
    row = decode_readings(_messages(spark, [payload])).collect()[0]
    assert row["type"] == "temp "
    assert row["deviceID"] == "été-1"
    assert row["ts"].timestamp() == 1.0


def test_landing_status(spark):
    payloads = [b'{"value":1,"type":"gas","deviceID":"d","gatewayID":"g","event_ts":5}',
                b'{"value":1}', b"{}", b"[1]", b"", None, b"junk"]
    landed = landed_readings(_messages(spark, payloads).withColumn(
        "kafka_ts", F.current_timestamp()))
    got = [r["status"] for r in landed.orderBy("kafka_offset").collect()]
    assert got == ["ok", "incomplete", "incomplete", "unparsed", "unparsed", "unparsed",
                   "unparsed"]


def _water(spark, rows):
    schema = "gatewayID STRING, deviceID STRING, type STRING, value DOUBLE, event_ts BIGINT"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("ts", F.timestamp_seconds(F.floor(F.col("event_ts") / 1000)))


def test_window_threshold_is_strict_and_on_the_sum(spark):
    start = 1_770_000_000_000 - 1_770_000_000_000 % 300_000
    alert = [("g", "a", "water", 1.0, start + i * 2000) for i in range(141)]
    quiet = ([("g", "b", "water", 1.0, start + i * 1000) for i in range(140)]
             + [("g", "b", "water", 0.0, start + 200_000 + i) for i in range(10)])
    single = [("g", "c", "water", 141.0, start)]
    nulls = [("g", "d", "water", None, start)] * 200
    df = _water(spark, alert + quiet + single + nulls)
    got = {r["deviceID"]: r["value_sum"] for r in water_alerts(window_totals(df)).collect()}
    assert got == {"a": 141.0, "c": 141.0}


def test_window_edges_and_sliding(spark):
    start = 1_770_000_000_000 - 1_770_000_000_000 % 300_000
    rows = ([("g", "a", "water", 1.0, start - 1 - i * 1000) for i in range(100)]
            + [("g", "a", "water", 1.0, start + i * 1000) for i in range(100)]
            + [("g", "e", "water", 1.0, start + 299_999), ("g", "e", "water", 1.0, start + 300_000)])
    df = _water(spark, rows)
    assert water_alerts(window_totals(df)).count() == 0
    sliding = window_totals(df, slide_seconds=60)
    assert water_alerts(sliding).where("deviceID = 'a'").count() > 0
    e = window_totals(df).where("deviceID = 'e'").collect()
    assert sorted(r["value_sum"] for r in e) == [1.0, 1.0]


def test_first_event_ts_is_numeric_minimum(spark):
    df = _water(spark, [("g", "a", "water", 1.0, 999), ("g", "a", "water", 1.0, 1000),
                        (None, "a", "water", 1.0, 1000)])
    got = {r["gatewayID"]: r["first_event_ts"] for r in window_totals(df).collect()}
    assert got == {"g": 999, None: 1000}
