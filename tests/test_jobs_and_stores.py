"""Streaming jobs equal their batch queries, survive restarts, and merges are idempotent."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sensorium.operators.health import first_deliveries
from sensorium.operators.readings import decode_readings
from sensorium.plans import core, jobs, reports
from sensorium.plans.reference_sql import GATEWAY_DAY_SUMMARY_SQL
from sensorium.session import work_path
from sensorium.sources.stores import merge_days, read_documents, write_documents, written
from sensorium.sources.tables import Tables
from sensorium.sources.topics import read_published, topic_stream
from sensorium.streaming import jobs as J
from tests.helpers import duck_rows, spark_rows


def test_threshold_job_equals_batch(spark, small):
    assert spark_rows(jobs.threshold_alert_job(spark, small)) == spark_rows(
        core.threshold_alerts(spark, small))


@pytest.fixture(scope="module")
def many_files(spark, small):
    """The tables with the topic stored as eight files, each a range of offsets of one partition."""
    folder = work_path(spark, "many-files")
    tables = Tables(spark, small)
    tables.messages().repartitionByRange(8, "kafka_partition", "kafka_offset").write.parquet(
        f"{folder}/sensor_messages.parquet")
    tables.settings().write.parquet(f"{folder}/device_settings.parquet")
    tables.changes().write.parquet(f"{folder}/settings_changes.parquet")
    tables.profiles().write.parquet(f"{folder}/gateway_profiles.parquet")
    return folder


@pytest.mark.parametrize("job, batch", [
    (jobs.threshold_alert_job, core.threshold_alerts),
    (jobs.geo_enrich_job, core.geo_enrich),
    (jobs.water_alert_job, core.water_alerts),
    (jobs.water_alert_update_job, core.water_alerts),
    (jobs.stream_late_data, core.window_totals),
    (jobs.stream_alert_counts, reports.alert_counts_hourly),
    (jobs.stream_gateway_silence, reports.gateway_silence),
    (jobs.stream_water_sessions, reports.water_sessions),
    (jobs.stream_settings_refresh, reports.alerts_at_arrival),
])
def test_streams_equal_batch_however_the_topic_is_stored(spark, small, many_files, job, batch):
    want = batch(spark, small)
    assert want.count()
    for folder, files in ((small, 0), (many_files, 0), (many_files, 3)):
        spark.conf.set(jobs.FILES_PER_BATCH, files)
        got = job(spark, folder)
        spark.conf.unset(jobs.FILES_PER_BATCH)
        if job is jobs.water_alert_update_job:  # leaves readings dated ahead to a side table
            assert {r[:4] for r in spark_rows(got)} <= {r[:4] for r in spark_rows(want, got.columns)} and got.count()
        else:
            assert spark_rows(got) == spark_rows(want, got.columns)


def test_jobs_restart_without_loss_or_repeats(spark, small):
    """Both alert jobs stop after half of the topic and go on with the rest."""
    tables = Tables(spark, small)
    root = work_path(spark, "restart")
    early = F.col("kafka_ts") < "2026-02-14 00:00:00"
    alerts, located = J.JobPaths(root=f"{root}/a"), J.JobPaths(root=f"{root}/b")
    for part in (early, ~early):
        tables.messages().where(part).coalesce(2).write.mode("append").parquet(f"{root}/topic")
        records = topic_stream(spark, archive=f"{root}/topic")
        for query in [J.threshold_alert_job(records, tables.settings(), alerts),
                      *J.enriched_alert_jobs(records, tables.settings(), tables.profiles, located)]:
            J.run_to_end(query)
    got = J.read_batches(spark, alerts.table("alerts"), J.ALERT_SCHEMA)
    assert spark_rows(got) == spark_rows(core.threshold_alerts(spark, small))
    got = J.read_batches(spark, located.table("threshold_alerts"), J.ENRICHED_ALERT_SCHEMA)
    want = core.alerts_enriched(spark, small)
    both = [c for c in want.columns if c in got.columns]
    assert spark_rows(got, both) == spark_rows(want, both)
    sent = read_published(spark, located.topic_folder, "events").select(
        F.from_json("message", J.ENRICHED_ALERT_SCHEMA).alias("m")).select("m.*").where("kind = 'threshold'")
    assert spark_rows(sent, both) == spark_rows(want, both)


def test_landing_stream_equals_batch(spark, small):
    assert spark_rows(jobs.readings_landing_stream(spark, small)) == spark_rows(
        jobs.readings_landing(spark, small))


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    spark.range(1000).repartition(3, "id").write.format("noop").mode("overwrite").save()
    assert shuffled() - before
    before = shuffled()
    table = written(spark.range(1000).repartition(3, "id"), "numbers")
    waited = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < waited:
        time.sleep(0.2)  # they are removed in the background
    assert not shuffled() - before and table.count() == 1000


def test_merge_is_idempotent_and_leaves_other_days_alone(spark):
    table = f"{work_path(spark, 'merge')}/table"

    def batch(rows):
        return spark.createDataFrame(rows, "k INT, v STRING, t STRING").withColumn("t", F.col("t").cast("timestamp"))

    def files():
        return {f for f in spark.read.parquet(table).inputFiles() if "2026-02-01" in f}

    merge_days(batch([(1, "a", "2026-02-01"), (2, "b", "2026-02-02")]), table, ["k"], "t")
    before = files()
    for _ in range(2):
        merge_days(batch([(2, "c", "2026-02-02"), (3, "d", "2026-02-03")]), table, ["k"], "t")
        assert sorted(r["v"] for r in spark.read.parquet(table).collect()) == ["a", "c", "d"]
    assert files() == before


def test_readings_upsert_holds_every_landed_reading_once(spark, small):
    ok = jobs.readings_landing(spark, small).where("status = 'ok'")
    assert spark_rows(jobs.readings_upsert(spark, small), ok.columns) == spark_rows(ok)


def test_document_retry_leaves_no_extra_documents(spark):
    schema = StructType.fromDDL("a INT, b STRING")
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], schema)
    index = f"{work_path(spark, 'docs')}/idx"
    write_documents(rows, index)
    write_documents(rows, index)
    assert spark_rows(read_documents(spark, index, schema)) == spark_rows(rows)


def test_stream_dedup_equals_batch(spark, small, many_files):
    decoded = decode_readings(Tables(spark, small).messages(),
                              carry=("kafka_partition", "kafka_offset", "kafka_ts"), with_payload=True)
    for folder, files in ((small, 0), (many_files, 1)):
        spark.conf.set(jobs.FILES_PER_BATCH, files)
        got = jobs.stream_reading_dedup(spark, folder)
        spark.conf.unset(jobs.FILES_PER_BATCH)
        assert spark_rows(got) == spark_rows(first_deliveries(decoded), got.columns)


def test_daily_summary_takes_runs_without_readings(spark):
    # Made-up records; those of the first and the third day are broken.
    rows = [(0, 1, "2026-02-01", b"junk"), (0, 2, "2026-02-02", b'{"gatewayID":"g","deviceID":"d","type":"gas","value":9,"event_ts":1770000000000}'),
            (0, 3, "2026-02-03", None)]
    folder = work_path(spark, "broken-days")
    spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, kafka_ts STRING, value BINARY").withColumn(
        "kafka_ts", F.col("kafka_ts").cast("timestamp")).write.parquet(f"{folder}/sensor_messages.parquet")
    spark.createDataFrame([("d", "gas", "g", 5.0, None, None)] * 2, "deviceID STRING, type STRING, gatewayID STRING, threshold DOUBLE, "
                          "minThreshold DOUBLE, maxThreshold DOUBLE").write.parquet(f"{folder}/device_settings.parquet")
    assert [tuple(r)[2:] for r in jobs.gateway_day_summary_job(spark, folder).collect()] == [(1, 1, 1, 0)]


def test_daily_summary_in_runs_equals_one_computation(spark, small, duck):
    got = jobs.gateway_day_summary_job(spark, small)
    assert spark_rows(got) == duck_rows(duck, GATEWAY_DAY_SUMMARY_SQL, got.columns)
