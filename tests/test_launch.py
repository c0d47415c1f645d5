"""Jobs started from the command line, over a stored topic and as they talk to brokers and stores."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming.readwriter import DataStreamReader

from sensorium.launch import JOBS, main, parse
from sensorium.plans import core
from sensorium.streaming import jobs as J
from tests.helpers import spark_rows

LOOKUPS = {"settings": "device_settings", "changes": "settings_changes", "profiles": "gateway_profiles"}


def lookups(job: str, folder: str) -> list[str]:
    return [part for name in JOBS[job].lookups for part in (f"--{name}", f"{folder}/{LOOKUPS[name]}.parquet")]


@pytest.mark.parametrize("job", JOBS)
def test_every_job_runs_to_the_end_of_a_stored_topic(spark, small, tmp_path, job):
    main([job, "--once", "--archive", f"{small}/sensor_messages.parquet", "--root", str(tmp_path), *lookups(job, small)])
    assert [p for p in (tmp_path / "tables").rglob("*.parquet")]


def test_a_second_start_adds_nothing(spark, small, tmp_path):
    call = ["threshold-alerts", "--once", "--archive", f"{small}/sensor_messages.parquet", "--root", str(tmp_path)]
    for _ in range(2):
        main([*call, *lookups("threshold-alerts", small)])
    alerts = J.read_batches(spark, f"{tmp_path}/tables/alerts", J.ALERT_SCHEMA)
    assert spark_rows(alerts) == spark_rows(core.threshold_alerts(spark, small), alerts.columns)


def test_brokers_and_stores_get_their_options(spark, small, tmp_path, monkeypatch):
    """The connectors are replaced by stored tables of the same shape; what they are asked for is compared."""
    records = spark.read.parquet(f"{small}/sensor_messages.parquet").select(
        F.col("msg_key").alias("key"), "value", "topic", F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"), F.col("kafka_ts").alias("timestamp"), F.lit(0).alias("timestampType"))
    records.write.parquet(f"{tmp_path}/kafka")
    asked, sent = {}, []

    def note(kind):
        def option(self, name, value):
            asked.setdefault(kind, {})[name] = value
            return self
        return option

    def named(kind, real):
        def choose(self, source):
            asked.setdefault(kind, {})["format"] = source
            return real(self, "parquet" if source in ("kafka", "org.elasticsearch.spark.sql") else source)
        return choose

    for kind, cls in (("read", DataStreamReader), ("write", DataFrameWriter), ("lookup", DataFrameReader)):
        monkeypatch.setattr(cls, "format", named(kind, cls.format))
    monkeypatch.setattr(DataStreamReader, "option", note("read"))
    monkeypatch.setattr(DataFrameWriter, "option", note("write"))
    monkeypatch.setattr(DataFrameReader, "options", lambda self, **o: asked["lookup"].update(o) or self)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: self.schema(records.schema).parquet(f"{tmp_path}/kafka"))
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: sent.extend(self._df.collect()))

    main(["threshold-alerts", "--once", "--brokers", "one:9092,two:9092", "--root", f"{tmp_path}/job", "--per-batch", "500",
          "--lookup-format", "org.elasticsearch.spark.sql", "--lookup-option", "es.nodes=es1", *lookups("threshold-alerts", small)])

    assert asked["read"] == {"format": "kafka", "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "sensor",
                             "startingOffsets": "latest", "maxOffsetsPerTrigger": "500"}
    assert asked["write"] == {"format": "kafka", "kafka.bootstrap.servers": "one:9092,two:9092", "topic": "events"}
    assert asked["lookup"] == {"format": "org.elasticsearch.spark.sql", "es.nodes": "es1"}
    alerts = core.threshold_alerts(spark, small)
    assert len(sent) == alerts.count() > 0
    assert all(row["key"] is None and json.loads(row["value"])["deviceID"] for row in sent)


@pytest.mark.parametrize("call", [
    "threshold-alerts --root r --archive a", "water-alerts --root r", "water-alerts --archive a",
    "water-alerts --root r --archive a --brokers b", "readings --root r --archive a --publish-on t",
    "readings --root r --archive a --lookup-option es.nodes", "unknown --root r --archive a"])
def test_incomplete_calls_end_with_a_message(call):
    with pytest.raises(SystemExit):
        parse(call.split())
