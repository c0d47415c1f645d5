"""Jobs that follow single sensors, and the table that forgets old readings, against SQL and hand-made cases."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorium.operators import sequences as S
from sensorium.plans import jobs
from sensorium.plans import reference_sql as R
from sensorium.session import work_path
from sensorium.sources.stores import partition_values
from sensorium.sources.tables import Tables
from sensorium.sources.topics import read_published, topic_stream
from sensorium.streaming import jobs as J
from sensorium.streaming import retention as RT
from sensorium.streaming import sensors as SN
from tests.helpers import duck_rows, spark_rows

START = datetime(2026, 2, 1)


@pytest.mark.parametrize("job, sql", [(jobs.alert_state_job, R.ALERT_STATE_SQL), (jobs.stuck_sensor_job, R.STUCK_SENSOR_SQL),
                                      (jobs.readings_retention_job, R.READINGS_RETENTION_SQL)], ids=["states", "stuck", "retention"])
def test_jobs_equal_reference_sql(spark, duck, small, job, sql):
    got = job(spark, small)
    want = duck_rows(duck, sql, got.columns)
    assert spark_rows(got) == want and want


def made_records(spark, readings):
    """Made-up records of one sensor: (hours until it arrives, hours until it is measured, value)."""
    rows = [(0, i, START + timedelta(hours=at), json.dumps({
        "gatewayID": "g", "deviceID": "d", "type": "gas", "value": value,
        "event_ts": 1_769_904_000_000 + int(measured * 3_600_000)}).encode()) for i, (at, measured, value) in readings]
    return spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, value BINARY")


def in_parts(spark, parts, start):
    """Run a job once per part of a topic, each time from where it stopped; its paths."""
    root, first = work_path(spark, "in-parts"), 0
    paths = J.JobPaths(root=root)
    for part in parts:
        made_records(spark, list(enumerate(part, first))).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        first += len(part)
        J.run_to_end(start(topic_stream(spark, archive=f"{root}/topic"), paths))
    return paths


def messages(spark, paths):
    return [json.loads(r["message"]) for r in read_published(spark, paths.topic_folder, "events").collect()]


def test_alert_states_go_on_after_a_restart(spark):
    settings = spark.createDataFrame([("d", "gas", "g", 5.0, None, None), ("d", "gas", "g", 7.0, None, None)],
                                     "deviceID STRING, type STRING, gatewayID STRING, threshold DOUBLE, minThreshold DOUBLE, maxThreshold DOUBLE")
    parts = [[(0, 0, 1), (1, 1, 6), (1, 1, 6)], [(2, 2, 9), (3, 0.5, 1), (3, 2, 1)], [(4, 4, 2), (5, 5, 2), (6, 4.5, 9)], [(7, 7, 8)]]
    paths = in_parts(spark, parts, lambda records, p: SN.alert_state_job(records, settings, p))
    found = sorted((m["kafka_offset"], m["state"], m["raised_ts"]) for m in messages(spark, paths))
    hour = 3_600_000
    assert found == [(1, "raised", 1_769_904_000_000 + hour), (6, "cleared", 1_769_904_000_000 + hour), (9, "raised", 1_769_904_000_000 + 7 * hour)]


def test_stuck_sensors_are_reported_once(spark):
    """The run grows over three starts; a late reading with another value then makes it two, and the second is new."""
    steady = [(h, h, 4.0) for h in range(24)]
    parts = [steady[:4], steady[4:12], steady[12:], [(25, 25, 5.0), (26, 14.5, 1.0), (26, 3, 9.0)]]
    seen = []

    def start(records, paths):
        query = SN.stuck_sensor_job(records, paths)
        query.awaitTermination()
        edges = J.read_batches(spark, paths.table("value_runs"), SN.EDGES_SCHEMA, with_batch=True)
        seen.append(sorted(((r["stuck_from"] - 1_769_904_000_000) / 3_600_000, r["readings"]) for r in SN.stuck_runs(edges).collect()))
        return query

    paths = in_parts(spark, parts, start)
    assert seen == [[], [(0, 12)], [(0, 24)], [(0, 15), (15, 9)]]
    told = [(m["stuck_from"] - 1_769_904_000_000) / 3_600_000 for m in messages(spark, paths)]
    assert sorted(told) == [0, 15]


def test_sensors_in_any_order_of_arrival(spark, duck, small):
    """The topic comes in five batches, each a range of offsets of one partition."""
    folder = work_path(spark, "shuffled-topic")
    Tables(spark, small).messages().repartitionByRange(5, "kafka_partition", F.desc("kafka_offset")).write.parquet(f"{folder}/sensor_messages.parquet")
    spark.conf.set(jobs.FILES_PER_BATCH, 1)
    got = jobs.stuck_sensor_job(spark, folder)
    spark.conf.unset(jobs.FILES_PER_BATCH)
    assert spark_rows(got) == duck_rows(duck, R.STUCK_SENSOR_SQL, got.columns)


def test_old_readings_become_hours(spark):
    """Loading a day again changes nothing; late readings join the hour they belong to."""
    table = f"{work_path(spark, 'retention')}/table"
    runs = {0: [(1, 0.1, 1.0), (1, 0.2, 3.0)], 3: [(72, 71.5, 2.0)], 9: [(216, 215, 4.0), (216, 0.3, 8.0), (216, 0.4, "Infinity")]}
    seen = []
    for day in (0, 3, 9, 3, 9, 0):
        records = made_records(spark, list(enumerate(runs[day], 10 * day)))
        RT.load_readings(records, date(2026, 2, 1) + timedelta(days=day), table)
        seen.append(sorted(((r["start"] - START) / timedelta(hours=1), r["kafka_offset"] is None, r["readings"], r["value_sum"])
                           for r in RT.retained_readings(spark, table).collect()))
    assert [len(s) for s in seen[:2]] == [2, 3]
    assert seen[2:] == [[(0.0, True, 4, 12.0), (71.5, False, 1, 2.0), (215.0, False, 1, 4.0)]] * 4


def test_a_load_reads_its_records_once(spark):
    """A recent reading, a late one and one without a value, all made up; then a day that has none to keep, and another."""
    table, passed = f"{work_path(spark, 'retention')}/table", spark.sparkContext.accumulator(0)

    def counted(value):
        passed.add(1)
        return value

    runs = {0: [(0, 0, None)], 20: [(480, 479, 1.0), (480, 5, 2.0), (480, 479, None)], 21: [(504, 503, None)], 22: [(528, 527, 3.0)]}
    for day, readings in runs.items():
        records = made_records(spark, list(enumerate(readings, 10 * day))).withColumn("value", F.udf(counted, "binary").asNondeterministic()("value"))
        RT.load_readings(records, date(2026, 2, 1) + timedelta(days=day), table)
    assert passed.value == 6
    assert sorted(partition_values(spark, table, "run")) == ["2026-02-21", "2026-02-23"]
    assert sorted((r["kafka_offset"] or 0, r["readings"], r["value_sum"]) for r in RT.retained_readings(spark, table).collect()) == [
        (0, 1, 2.0), (200, 1, 1.0), (220, 1, 3.0)]


def test_sensors_share_states(spark):
    """Forty made-up sensors with a reading each; one state for each would cost more than its reading."""
    rows = [(0, i, START, json.dumps({"gatewayID": "g", "deviceID": f"d{i}", "type": "gas", "value": 1, "event_ts": 1_769_904_000_000}).encode())
            for i in range(40)]
    root = work_path(spark, "shared-states")
    spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, value BINARY").write.parquet(f"{root}/topic")
    query = SN.stuck_sensor_job(topic_stream(spark, archive=f"{root}/topic"), J.JobPaths(root=root))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_few_readings_outlast_the_first_step_of_alert_states(spark):
    """Only changes and the reading at which the series stands are kept of a hundred made-up readings."""
    schema = SN.LAST_READING_SCHEMA
    rows = [("g", "d", "gas", START + timedelta(hours=i), 0, i, 1.0, i, 40 <= i < 60, None) for i in range(100)]
    got = S.state_changes(spark.createDataFrame(rows, schema), spark.createDataFrame([], schema), SN.SERIES).collect()
    assert sorted((r["event_ts"], r["changed"], r["raised_ts"]) for r in got) == [(40, True, 40), (60, True, 40), (99, False, 40)]


def test_landing_holds_payloads_of_the_quarantine_only(spark, small, monkeypatch):
    held, split = [], J.split_landing

    def seen(landed):
        held.extend(landed.groupBy((F.col("status") == "ok").alias("ok")).agg(F.count("payload_bytes").alias("n")).collect())
        return split(landed)

    monkeypatch.setattr(J, "split_landing", seen)
    jobs.readings_landing_stream(spark, small)
    found = {r["ok"]: r["n"] for r in held}
    assert found[True] == 0 and found[False] > 0
