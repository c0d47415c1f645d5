"""Run the continuous jobs and the sinks over a table folder.

Each function streams the files of ``sensor_messages``, runs the job until it
has read them all, and returns the job's result table as a batch DataFrame. The same job functions run against Kafka when
:class:`sensorium.streaming.jobs.JobPaths` names brokers.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorium.operators import enrich as E
from sensorium.operators import health as H
from sensorium.operators import settings as ST
from sensorium.operators import summaries as SU
from sensorium.operators.alerts import ALERT_COLUMNS
from sensorium.operators.readings import LANDING_COLUMNS, decode_readings, landed_readings
from sensorium.plans import core
from sensorium.session import use_utc, work_path
from sensorium.sources.stores import merge_days, read_documents, replace_table, write_documents
from sensorium.sources.tables import MESSAGES, Tables, table_path
from sensorium.sources.topics import publish, read_published, topic_stream
from sensorium.streaming import jobs as J
from sensorium.streaming import retention as RT
from sensorium.streaming import sensors as SN


#: Session setting: how many files of the topic a micro-batch reads; all there are if unset.
FILES_PER_BATCH = "sensorium.replay.filesPerBatch"


def _replay(spark: SparkSession, base: str, purpose: str) -> tuple[DataFrame, J.JobPaths]:
    use_utc(spark)
    files = int(spark.conf.get(FILES_PER_BATCH, "0"))
    records = topic_stream(spark, archive=table_path(base, MESSAGES), max_per_trigger=files or None)
    return records, J.JobPaths(root=work_path(spark, purpose))


def threshold_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream threshold alerts, publish them on ``events``, return the alerts table."""
    records, paths = _replay(spark, base, "threshold_alert_job")
    J.run_to_end(J.threshold_alert_job(records, Tables(spark, base).settings(), paths))
    return J.read_batches(spark, paths.table("alerts"), J.ALERT_SCHEMA)


#: When alerting went live on the topic, by broker time.
FIRST_START = "2026-02-15 00:00:00"


def alert_job_first_start(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of a job that finds history on the topic and publishes only what is new."""
    records, paths = _replay(spark, base, "alert_job_first_start")
    J.run_to_end(J.threshold_alert_job(records, Tables(spark, base).settings(), paths, publish_from=FIRST_START))
    return J.read_batches(spark, paths.table("alerts"), f"{J.ALERT_SCHEMA}, published BOOLEAN")


def geo_enrich_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream enriched readings, publish them on ``geoenriched``, return the table."""
    records, paths = _replay(spark, base, "geo_enrich_job")
    J.run_to_end(J.geo_enrich_job(records, Tables(spark, base).profiles(), paths))
    return J.read_batches(spark, paths.table("enriched"), J.ENRICHED_SCHEMA)


def water_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Water alerts in complete mode, no watermark; the final alert table."""
    records, paths = _replay(spark, base, "water_alert_job")
    J.run_to_end(J.water_alert_job(records, paths))
    return spark.read.schema(J.WINDOW_SCHEMA).parquet(paths.table("water_alerts")).orderBy(
        "window_start")


def stream_water_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The same job as :func:`water_alert_job`."""
    return water_alert_job(spark, base)


def stream_late_data(spark: SparkSession, base: str) -> DataFrame:
    """All water window totals kept on the stream with no watermark."""
    records, paths = _replay(spark, base, "stream_late_data")
    J.run_to_end(J.water_alert_job(records, paths, only_alerts=False, table="totals"))
    return spark.read.schema(J.WINDOW_SCHEMA).parquet(paths.table("totals"))


def water_alert_update_job(spark: SparkSession, base: str) -> DataFrame:
    """Water alerts in update mode with a ten-minute watermark (bounded state)."""
    records, paths = _replay(spark, base, "water_alert_update_job")
    J.run_to_end(J.water_alert_job(records, paths, mode="update"))
    J.run_to_end(J.future_readings_job(records, paths))
    return J.latest_windows(spark, paths.table("water_alerts"))


def water_alert_append_job(spark: SparkSession, base: str) -> DataFrame:
    """One final water alert per window closed by a ten-minute watermark."""
    records, paths = _replay(spark, base, "water_alert_append_job")
    J.run_to_end(J.water_alert_job(records, paths, mode="append"))
    J.run_to_end(J.future_readings_job(records, paths))
    return J.read_batches(spark, paths.table("water_alerts"), J.WINDOW_SCHEMA)


def readings_landing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Land the topic continuously; the typed readings and the quarantine together."""
    records, paths = _replay(spark, base, "readings_landing_stream")
    J.run_to_end(J.readings_landing_job(records, paths))
    ok = J.read_batches(spark, paths.table("readings"), J.LANDING_SCHEMA)
    bad = J.read_batches(spark, paths.table("quarantine"), J.QUARANTINE_SCHEMA)
    return ok.unionByName(bad.select(*LANDING_COLUMNS))


def stream_settings_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Alerts judged against the settings in force when each record arrived."""
    records, paths = _replay(spark, base, "stream_settings_refresh")
    tables = Tables(spark, base)
    J.run_to_end(J.settings_refresh_job(records, tables.settings, tables.changes, paths))
    return J.read_batches(spark, paths.table("alerts"), J.REFRESH_SCHEMA)


def stream_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly alert counts per gateway and type, kept on the stream."""
    records, paths = _replay(spark, base, "stream_alert_counts")
    J.run_to_end(J.alert_counts_job(records, Tables(spark, base).settings(), paths))
    return spark.read.parquet(paths.table("alert_counts"))


def stream_record_quality(spark: SparkSession, base: str) -> DataFrame:
    """Records and bytes per five broker minutes and status, kept on the stream."""
    records, paths = _replay(spark, base, "stream_record_quality")
    J.run_to_end(J.record_quality_job(records, paths))
    return spark.read.parquet(paths.table("record_quality"))


def stream_device_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading per series, maintained by the stream."""
    records, paths = _replay(spark, base, "stream_device_last_seen")
    J.run_to_end(J.device_last_seen_job(records, paths))
    return spark.read.parquet(paths.table("last_seen"))


def enriched_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Threshold and water alerts with their gateway's location, from two streams."""
    tables = Tables(spark, base)
    records, paths = _replay(spark, base, "enriched_alert_job")
    for query in J.enriched_alert_jobs(records, tables.settings(), tables.profiles, paths):
        J.run_to_end(query)
    return J.read_batches(spark, paths.table("threshold_alerts"), J.ENRICHED_ALERT_SCHEMA).union(
        spark.read.schema(J.ENRICHED_ALERT_SCHEMA).parquet(paths.table("water_alerts")))


# Sinks and merges --------------------------------------------------------------

def topic_sink(spark: SparkSession, base: str, topic: str = "events") -> DataFrame:
    """Publish every threshold alert on ``topic``; return the published messages."""
    folder = work_path(spark, "topic_sink")
    alerts = core.threshold_alerts(spark, base)
    publish(E.to_message(alerts, ALERT_COLUMNS), topic, folder=folder)
    return read_published(spark, folder, topic)


def document_sink(spark: SparkSession, base: str) -> DataFrame:
    """Index every threshold alert as a document, retry the write, read the index back."""
    index = f"{work_path(spark, 'document_sink')}/alerts"
    alerts = core.threshold_alerts(spark, base)
    write_documents(alerts, index)
    write_documents(alerts, index)
    schema = StructType.fromDDL(J.ALERT_SCHEMA)
    return read_documents(spark, index, schema)


def readings_landing(spark: SparkSession, base: str) -> DataFrame:
    """Land every record: ok rows in the readings table, the rest in quarantine."""
    use_utc(spark)
    root = work_path(spark, "readings_landing")
    ok, bad = J.split_landing(landed_readings(Tables(spark, base).messages()))
    ok.write.mode("overwrite").parquet(f"{root}/readings")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    readings = spark.read.schema(J.LANDING_SCHEMA).parquet(f"{root}/readings")
    quarantine = spark.read.schema(J.QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")
    return readings.unionByName(quarantine.select(*LANDING_COLUMNS))


def readings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge two overlapping batches of landed readings into a keyed table."""
    use_utc(spark)
    table = work_path(spark, "readings_upsert")
    ok, _ = J.split_landing(landed_readings(Tables(spark, base).messages()))
    first = ok.where(F.col("kafka_ts") < F.lit("2026-02-15 00:00:00").cast("timestamp"))
    second = ok.where(F.col("kafka_ts") >= F.lit("2026-02-14 00:00:00").cast("timestamp"))
    for batch in (first, second):
        merge_days(batch, table, ["kafka_partition", "kafka_offset"], "kafka_ts")
    return spark.read.parquet(table).drop("day")


def broker_days(messages: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """The records of each UTC day of broker time, in ascending order."""
    day = F.to_date("kafka_ts")
    for (run,) in messages.select(day).distinct().orderBy(day).collect():
        since = F.lit(run).cast("timestamp")
        yield run, messages.where((F.col("kafka_ts") >= since) & (F.col("kafka_ts") < since + F.expr("INTERVAL 1 DAY")))


def gateway_day_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily summary per gateway, loaded one broker day at a time."""
    use_utc(spark)
    tables, paths = Tables(spark, base), J.JobPaths(root=work_path(spark, "gateway_day_summary"))
    for run, records in broker_days(tables.messages()):
        J.load_into_summary(records, tables.settings(), str(run), paths)
    summary = spark.read.schema(J.SUMMARY_SCHEMA).parquet(paths.table("gateway_days"))
    return summary.select("gatewayID", "day", "readings", "devices", "alerts", "water_alerts")


def readings_retention_job(spark: SparkSession, base: str) -> DataFrame:
    """Readings of the last week whole and older ones by the hour, loaded one broker day at a time."""
    use_utc(spark)
    table = work_path(spark, "readings_retention")
    for run, records in broker_days(Tables(spark, base).messages()):
        RT.load_readings(records, run, table)
    return RT.retained_readings(spark, table)


def settings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the change feed into a copy of the settings table, and once more as a feed that is sent again."""
    tables, table = Tables(spark, base), work_path(spark, "settings_upsert")
    tables.settings().write.parquet(table)
    for _ in range(2):
        replace_table(ST.apply_changes(spark.read.parquet(table), tables.changes()), table)
    return spark.read.parquet(table)


def stream_source(spark: SparkSession, base: str) -> DataFrame:
    """Replay the topic as a stream and land the raw records unchanged."""
    records, paths = _replay(spark, base, "stream_source")
    schema = "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, topic STRING, " \
             "msg_key BINARY, value BINARY"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.table('records')}/batch={batch_id}")

    query = (records.writeStream.queryName("topic_replay")
             .option("checkpointLocation", paths.checkpoint)
             .foreachBatch(each_batch).trigger(availableNow=True).start())
    J.run_to_end(query)
    return J.read_batches(spark, paths.table("records"), schema)


def stream_reading_dedup(spark: SparkSession, base: str) -> DataFrame:
    """First delivery and copy count per payload, kept in expiring stream state."""
    records, paths = _replay(spark, base, "stream_reading_dedup")
    J.run_to_end(J.reading_dedup_job(records, paths))
    return J.distinct_deliveries(spark, paths.table("dedup"))


def stream_gateway_silence(spark: SparkSession, base: str) -> DataFrame:
    """Gateway outages of over thirty minutes, kept up to date by the stream."""
    records, paths = _replay(spark, base, "stream_gateway_silence")
    J.run_to_end(J.gateway_silence_job(records, paths))
    return spark.read.parquet(paths.table("silence"))


def stream_water_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Water flow sessions per meter, kept in session-window state on the stream."""
    records, paths = _replay(spark, base, "stream_water_sessions")
    J.run_to_end(J.water_sessions_job(records, paths))
    return spark.read.schema(J.SESSION_SCHEMA).parquet(paths.table("water_sessions"))


def water_alert_presence_job(spark: SparkSession, base: str) -> DataFrame:
    """Water alerts with the motion near their gateway, kept up to date by the stream."""
    records, paths = _replay(spark, base, "water_alert_presence_job")
    J.run_to_end(J.water_presence_job(records, paths))
    return spark.read.parquet(paths.table("water_presence"))


def alert_state_job(spark: SparkSession, base: str) -> DataFrame:
    """When sensors started to break their limits and when they were back within them."""
    records, paths = _replay(spark, base, "alert_state_job")
    J.run_to_end(SN.alert_state_job(records, Tables(spark, base).settings(), paths))
    return J.read_batches(spark, paths.table("alert_states"), SN.STATE_CHANGE_SCHEMA)


def stuck_sensor_job(spark: SparkSession, base: str) -> DataFrame:
    """Sensors that repeated one value for six hours and more."""
    records, paths = _replay(spark, base, "stuck_sensor_job")
    J.run_to_end(SN.stuck_sensor_job(records, paths))
    return SN.stuck_runs(J.read_batches(spark, paths.table("value_runs"), SN.EDGES_SCHEMA, with_batch=True))


# Daily summaries -----------------------------------------------------------------

#: The summaries are loaded in two runs, the second with late readings of days in the first.
SECOND_RUN = "2026-02-15 00:00:00"


def _stored_days(spark: SparkSession, base: str, name: str, summarize, merge) -> DataFrame:
    use_utc(spark)
    table = work_path(spark, name)
    readings = H.with_skew(decode_readings(Tables(spark, base).messages(), carry=("kafka_ts",))).where(H.plausible_clock())
    for run in (F.col("kafka_ts") < SECOND_RUN, F.col("kafka_ts") >= SECOND_RUN):
        SU.add_days(summarize(readings.where(run)), table, merge)
    return spark.read.parquet(table)


def device_turnover_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Devices per week, new ones and lost ones, from one stored sketch per day."""
    return SU.weekly_turnover(_stored_days(spark, base, "device_days", SU.device_days, SU.merge_device_days))


def rolling_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Percentiles of sensor values over the last seven days, from one stored sketch per type and day."""
    return SU.rolling_percentiles(_stored_days(spark, base, "value_days", SU.value_days, SU.merge_value_days))
