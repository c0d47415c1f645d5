"""The continuous jobs: Structured Streaming over the sensor topic.

Every job reads raw records from :func:`sensorium.sources.topics.topic_stream`,
decodes them with the batch operators, and writes through ``foreachBatch``.
Each micro-batch writes its results to a ``batch=<id>`` folder with
overwrite, so a batch that is replayed after a crash (Spark re-runs the
batch whose offsets were logged but not committed) replaces its own output:
the result tables hold every row exactly once. Topic copies go through
:func:`sensorium.sources.topics.publish`, at least once on Kafka.

Progress and state live in the checkpoint folder; restarting a job with the
same checkpoint resumes where it stopped. ``trigger`` is passed to
``DataStreamWriter.trigger``: ``{"availableNow": True}`` drains what is
there and stops (backfills, tests); ``{"processingTime": "10 seconds"}``
runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorium.functions.rules import THRESHOLD_TYPES, threshold_rule
from sensorium.functions.timecols import MS_PER_MINUTE, bucket_start, ms_to_timestamp, timestamp_ms
from sensorium.operators import alerts as A
from sensorium.operators import enrich as E
from sensorium.operators import health as H
from sensorium.operators import settings as ST
from sensorium.operators import usage as U
from sensorium.operators import windows as W
from sensorium.operators.readings import LANDING_COLUMNS, decode_readings, landed_readings
from sensorium.sources.stores import path_exists
from sensorium.sources.topics import publish

Loader = Callable[[], DataFrame]


@dataclass
class JobPaths:
    """Where a job keeps its checkpoint, result tables and topic copies."""

    root: str
    topics: str | None = None
    servers: str | None = None
    trigger: dict = field(default_factory=lambda: {"availableNow": True})

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def topic_folder(self) -> str:
        return self.topics or f"{self.root}/topics"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str,
                 with_batch: bool = False) -> DataFrame:
    """Read a table written batch by batch; ``batch`` is the micro-batch id."""
    full = f"{schema}, batch BIGINT"
    if not path_exists(spark, path):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).parquet(path)
    return df if with_batch else df.drop("batch")


def _start(df: DataFrame, paths: JobPaths, name: str, each_batch, mode: str = "append",
           checkpoint: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint or paths.checkpoint)
              .foreachBatch(each_batch).trigger(**paths.trigger))
    return writer.start()


def _timed(records: DataFrame) -> DataFrame:
    return decode_readings(records, carry=("kafka_partition", "kafka_offset", "kafka_ts"))


# Threshold alerts ------------------------------------------------------------

ALERT_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, deviceID STRING, type STRING, "
                "gatewayID STRING, value DOUBLE, event_ts BIGINT, threshold DOUBLE, "
                "minThreshold DOUBLE, maxThreshold DOUBLE, label STRING, unit STRING, "
                "updated_at TIMESTAMP")


def threshold_alert_job(records: DataFrame, settings: DataFrame, paths: JobPaths,
                        topic: str = "events", publish_from: str | None = None) -> StreamingQuery:
    """Judge every streamed reading against its settings and publish alerts.

    A stream-static join: the settings are a lookup assumed unchanged while
    the job runs. Alerts land in the ``alerts`` table and, as JSON objects
    of their non-null columns, on ``topic``. With ``publish_from``, a time of the
    broker, alerts of older records are stored but not published; the column
    ``published`` tells which are.
    """
    alerts = A.threshold_alerts(decode_readings(records), settings)
    if publish_from:
        alerts = A.threshold_alerts(_timed(records), settings, carry=("kafka_ts",))
        since = F.col("kafka_ts") >= F.lit(publish_from).cast("timestamp")
        alerts = alerts.withColumn("published", since).drop("kafka_ts")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch, paths.table("alerts"), batch_id)
        sent = batch.where("published") if publish_from else batch
        publish(E.to_message(sent, A.ALERT_COLUMNS), topic, paths.servers, paths.topic_folder,
                batch_id)
        batch.unpersist()

    return _start(alerts, paths, "threshold_alerts", each_batch)


# Geo enrichment --------------------------------------------------------------

ENRICHED_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, gatewayID STRING, value DOUBLE, "
                   "type STRING, deviceID STRING, event_ts BIGINT, ts STRING, "
                   "geo_location STRING, latitude DOUBLE, longitude DOUBLE")


def geo_enrich_job(records: DataFrame, profiles: DataFrame, paths: JobPaths,
                   topic: str = "geoenriched") -> StreamingQuery:
    """Add the gateway location to every streamed reading and publish it."""
    enriched = E.geo_enrich(decode_readings(records), profiles)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch, paths.table("enriched"), batch_id)
        publish(E.to_message(batch, E.ENRICHED_COLUMNS), topic, paths.servers,
                paths.topic_folder, batch_id)
        batch.unpersist()

    return _start(enriched, paths, "geo_enrich", each_batch)


# Water windows ---------------------------------------------------------------

WINDOW_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, gatewayID STRING, "
                 "deviceID STRING, value_sum DOUBLE, first_event_ts BIGINT")


def _flat_alert_messages(alerts: DataFrame) -> DataFrame:
    return E.to_message(alerts, W.WINDOW_COLUMNS)


def water_alert_job(records: DataFrame, paths: JobPaths, topic: str = "events",
                    mode: str = "complete", watermark: str = "10 minutes",
                    only_alerts: bool = True, table: str = "water_alerts") -> StreamingQuery:
    """Five-minute water totals per device; publish windows above the threshold.

    ``complete``: no watermark, a reading of any age updates its window and
    every trigger re-emits all qualifying windows (state is never evicted).
    ``update``: a watermark bounds the state and each trigger emits the
    windows it changed. ``append``: one final row per window once the
    watermark has passed its end. With a watermark, readings dated over an
    hour after their broker time are left out so that a wrong device clock
    cannot push the watermark past everyone else's windows;
    :func:`future_readings_job` sets them aside.
    """
    readings = _timed(records)
    if mode != "complete":
        readings = (H.with_skew(readings).where(F.col("skew_ms") <= H.FUTURE_SKEW_MS)
                    .withWatermark("ts", watermark))
    totals = W.window_totals(readings)
    limit = W.water_threshold()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.where(F.col("value_sum") > limit) if only_alerts else batch
        out = out.select(*W.WINDOW_COLUMNS).persist()
        if mode == "complete":
            out.orderBy("window_start").write.mode("overwrite").parquet(paths.table(table))
        else:
            _write_batch(out, paths.table(table), batch_id)
        if only_alerts:
            publish(_flat_alert_messages(out), topic, paths.servers, paths.topic_folder, batch_id)
        out.unpersist()

    return _start(totals, paths, f"water_{mode}", each_batch, mode=mode)


def water_presence_job(records: DataFrame, paths: JobPaths, topic: str = "events") -> StreamingQuery:
    """Water alerts with the motion near their gateway, to tell a leak in an empty home from ordinary use.

    The state holds five-minute sums of both kinds of readings, so they can arrive in any order. Each
    batch stores and publishes the alerts as they then stand. Only plausible device clocks are used.
    """
    readings = H.with_skew(_timed(records)).where(H.plausible_clock())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = W.alerts_with_presence(batch.persist()).persist()
        alerts.write.mode("overwrite").parquet(paths.table("water_presence"))
        publish(E.to_message(alerts), topic, paths.servers, paths.topic_folder, batch_id)
        alerts.unpersist()
        batch.unpersist()

    return _start(W.presence_slots(readings), paths, "water_presence", each_batch, mode="complete")


def latest_windows(spark: SparkSession, path: str) -> DataFrame:
    """Collapse update-mode emissions to the last emitted total per window."""
    rows = read_batches(spark, path, WINDOW_SCHEMA, with_batch=True)
    key = ["window_start", "gatewayID", "deviceID"]
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*W.WINDOW_COLUMNS), "batch").alias("w"))
    return latest.select("w.*")


# Alerts with locations --------------------------------------------------------

ENRICHED_ALERT_SCHEMA = ("kind STRING, kafka_partition INT, kafka_offset BIGINT, window_start TIMESTAMP, "
                         "deviceID STRING, type STRING, gatewayID STRING, value DOUBLE, event_ts BIGINT, "
                         "threshold DOUBLE, minThreshold DOUBLE, maxThreshold DOUBLE, geo_location STRING, "
                         "latitude DOUBLE, longitude DOUBLE")


def enriched_alert_jobs(records: DataFrame, settings: DataFrame, load_profiles: Loader, paths: JobPaths,
                        topic: str = "events") -> list[StreamingQuery]:
    """Publish threshold and water alerts with the location of their gateway.

    Each micro-batch reads the profiles anew, joins them, and publishes what it
    stores. Threshold alerts are added batch by batch. Water alerts follow their
    windows' totals, so each batch stores and publishes all that then hold.
    """
    none = {"kafka_partition": "int", "kafka_offset": "bigint", "window_start": "timestamp",
            "threshold": "double", "minThreshold": "double", "maxThreshold": "double"}
    columns = [c.split(" ")[0] for c in ENRICHED_ALERT_SCHEMA.split(", ")][:-3]

    def send(alerts: DataFrame, kind: str, batch_id: int, whole: bool) -> None:
        missing = {c: F.lit(None).cast(t) for c, t in none.items() if c not in alerts.columns}
        alerts = alerts.withColumns({"kind": F.lit(kind), **missing}).select(*columns)
        located = E.with_location(alerts, load_profiles()).persist()
        path = paths.table(f"{kind}_alerts")
        located.write.mode("overwrite").parquet(path if whole else f"{path}/batch={batch_id}")
        publish(E.to_message(located), topic, paths.servers, paths.topic_folder, f"{kind}-{batch_id}")
        located.unpersist()

    def water(batch: DataFrame, batch_id: int) -> None:
        high = batch.where(F.col("value_sum") > W.water_threshold()).withColumn("type", F.lit("water"))
        send(high.withColumnsRenamed({"value_sum": "value", "first_event_ts": "event_ts"}), "water", batch_id, True)

    return [
        _start(A.threshold_alerts(decode_readings(records), settings), paths, "located_threshold_alerts",
               lambda batch, i: send(batch, "threshold", i, False), checkpoint=f"{paths.checkpoint}/threshold"),
        _start(W.window_totals(_timed(records)), paths, "located_water_alerts", water, "complete",
               checkpoint=f"{paths.checkpoint}/water"),
    ]


def alert_landing_job(messages: DataFrame, paths: JobPaths) -> StreamingQuery:
    """Land located alerts from their messages, with how often each was delivered.

    ``messages`` is a stream with the JSON text in ``message``. Each batch stores its own counts,
    so the job keeps no state and old alerts aren't written again; :func:`landed_alerts` adds them up.
    """
    alert = F.from_json("message", ENRICHED_ALERT_SCHEMA).alias("alert")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.select("alert.*")
        counted = alerts.groupBy(*alerts.columns).agg(F.count(F.lit(1)).alias("messages"))
        _write_batch(counted, paths.table("landed_alerts"), batch_id)

    return _start(messages.select(alert), paths, "alert_landing", each_batch)


def landed_alerts(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """The alert table of :func:`alert_landing_job`: alerts that are equal in every column are one row."""
    counts = read_batches(spark, paths.table("landed_alerts"), f"{ENRICHED_ALERT_SCHEMA}, messages BIGINT")
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("messages").alias("messages"))


# Landing ---------------------------------------------------------------------

LANDING_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, value DOUBLE, "
                  "type STRING, deviceID STRING, gatewayID STRING, event_ts BIGINT, "
                  "ts TIMESTAMP, status STRING")

QUARANTINE_SCHEMA = LANDING_SCHEMA + ", payload BINARY"


def split_landing(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed ``ok`` rows and the quarantined rest with raw payload."""
    ok = landed.where(F.col("status") == "ok").select(*LANDING_COLUMNS)
    bad = landed.where(F.col("status") != "ok").select(
        *LANDING_COLUMNS, F.col("payload_bytes").alias("payload"))
    return ok, bad


def readings_landing_job(records: DataFrame, paths: JobPaths) -> StreamingQuery:
    """Land every record in the readings table or the quarantine, exactly once."""
    # Only the quarantine keeps payloads, so the others needn't be held while a batch is written.
    landed = landed_readings(records).select(
        *LANDING_COLUMNS, F.when(F.col("status") != "ok", F.col("payload_bytes")).alias("payload_bytes"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok, bad = split_landing(batch)
        _write_batch(ok, paths.table("readings"), batch_id)
        _write_batch(bad, paths.table("quarantine"), batch_id)
        batch.unpersist()

    return _start(landed, paths, "readings_landing", each_batch)


# Daily summary -----------------------------------------------------------------

SUMMARY_SCHEMA = "gatewayID STRING, readings BIGINT, devices BIGINT, alerts BIGINT, water_alerts BIGINT, day DATE"
SUMMARY_PARTS_SCHEMA = ("gatewayID STRING, deviceID STRING, window_start TIMESTAMP, readings BIGINT, alerts BIGINT, "
                        "value_sum DOUBLE, run STRING, day DATE")


def load_into_summary(records: DataFrame, settings: DataFrame, run: str, paths: JobPaths) -> None:
    """Add the records of one run and correct the summary of every day that they touch.

    What is kept of a run are sums by device and day, so readings are never read again. Loading a
    run again replaces its sums, and days that it doesn't touch stay as they are.
    """
    spark = records.sparkSession
    readings = decode_readings(records).where("gatewayID IS NOT NULL AND ts IS NOT NULL")
    kept = paths.table("summary_parts")
    (U.gateway_day_parts(A.mark_alerts(readings, settings))
     .write.partitionBy("day").mode("overwrite").parquet(f"{kept}/run={run}"))
    parts = spark.read.schema(SUMMARY_PARTS_SCHEMA).parquet(kept)
    touched = parts.join(parts.where(F.col("run") == run).select("day").distinct(), "day", "left_semi")
    (U.gateway_day_summary(touched).write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(paths.table("gateway_days")))


# Settings refresh ------------------------------------------------------------

REFRESH_COLUMNS = ("kafka_partition", "kafka_offset", "deviceID", "type", "gatewayID", "value",
                   "event_ts", "threshold", "minThreshold", "maxThreshold")
REFRESH_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, deviceID STRING, type STRING, "
                  "gatewayID STRING, value DOUBLE, event_ts BIGINT, threshold DOUBLE, "
                  "minThreshold DOUBLE, maxThreshold DOUBLE")


def settings_refresh_job(records: DataFrame, load_settings: Loader, load_changes: Loader,
                         paths: JobPaths) -> StreamingQuery:
    """Judge readings against the settings in force when each record arrived.

    The settings and the change feed are re-read by the loaders in every
    micro-batch, so edits take effect without a restart; each record sees
    the changes made up to its broker time.
    """
    readings = _timed(records).where(F.col("type").isin(*THRESHOLD_TYPES)).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "deviceID", "type", "gatewayID",
        "value", "event_ts")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        paired = ST.settings_in_force(batch, load_settings(), load_changes(),
                                      timestamp_ms("kafka_ts"))
        alerts = paired.where(threshold_rule()).select(*REFRESH_COLUMNS)
        _write_batch(alerts, paths.table("alerts"), batch_id)

    return _start(readings, paths, "settings_refresh", each_batch)


# Monitoring ------------------------------------------------------------------

def alert_counts_job(records: DataFrame, settings: DataFrame, paths: JobPaths) -> StreamingQuery:
    """Hourly alert counts per gateway and type, with distinct devices.

    Streaming aggregation in complete mode over (hour, gateway, type,
    device); each trigger folds the devices into the per-type counts and
    rewrites the monitoring table.
    """
    alerts = A.threshold_alerts(decode_readings(records), settings).where(
        F.col("event_ts").isNotNull())
    per_device = alerts.groupBy(bucket_start("event_ts", 3_600_000).alias("hour_start"),
                                "gatewayID", "type", "deviceID").agg(
        F.count(F.lit(1)).alias("n"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour_start", "gatewayID", "type").agg(
            F.sum("n").alias("alerts"), F.count("deviceID").alias("devices"))
        counts.write.mode("overwrite").parquet(paths.table("alert_counts"))

    return _start(per_device, paths, "alert_counts", each_batch, mode="complete")


def record_quality_job(records: DataFrame, paths: JobPaths) -> StreamingQuery:
    """Records and payload bytes per five minutes of broker time and status."""
    landed = landed_readings(records)
    counts = landed.groupBy(bucket_start(timestamp_ms("kafka_ts"), 5 * MS_PER_MINUTE)
                            .alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("payload_bytes"), F.lit(0)).cast("bigint")).alias("bytes"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.table("record_quality"))

    return _start(counts, paths, "record_quality", each_batch, mode="complete")


def device_last_seen_job(records: DataFrame, paths: JobPaths) -> StreamingQuery:
    """Latest reading per series, kept in streaming state and written each batch."""
    readings = _timed(records).where(
        F.col("gatewayID").isNotNull() & F.col("deviceID").isNotNull()
        & F.col("type").isNotNull() & F.col("event_ts").isNotNull())
    latest = F.struct("event_ts", "kafka_ts", "kafka_partition", "kafka_offset")
    state = readings.groupBy("gatewayID", "deviceID", "type").agg(
        F.max("event_ts").alias("last_event_ts"),
        F.max_by("value", latest).alias("last_value"),
        F.max("kafka_ts").alias("last_kafka_ts"),
        F.count(F.lit(1)).alias("readings"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.table("last_seen"))

    return _start(state, paths, "device_last_seen", each_batch, mode="complete")


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query with an ``availableNow`` trigger has drained its input."""
    query.awaitTermination()


DEDUP_SCHEMA = "key STRING, at BIGINT, kafka_partition INT, kafka_offset BIGINT, copies BIGINT, new BOOLEAN"
SEEN_SCHEMA = "keys ARRAY<STRING>, last_seen ARRAY<BIGINT>"


def reading_dedup_job(records: DataFrame, paths: JobPaths, keep_for_s: int = 3600, groups: int = 64) -> StreamingQuery:
    """First delivery of each payload; ``new`` tells it from further copies.

    Payloads are dealt to ``groups`` by their digest. The state of a group has the payloads that it saw
    within ``keep_for_s`` of its latest broker time. A topic partition that lags behind loses nothing:
    its records are only compared with what is still remembered. Each batch writes what it found,
    and :func:`distinct_deliveries` puts it together.
    """
    landed = decode_readings(records, carry=("kafka_partition", "kafka_offset", "kafka_ts"), with_payload=True)
    keyed = landed.select(H.copy_key().alias("key"), F.unix_micros("kafka_ts").alias("at"), "kafka_partition", "kafka_offset")
    keyed = keyed.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)))
    place = ["at", "kafka_partition", "kafka_offset"]

    def work(_group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = dict(zip(*state.get, strict=True)) if state.exists else {}
        for rows in batches:
            found = rows.sort_values(place).groupby("key", sort=False, as_index=False).agg(
                **{c: (c, "first") for c in place}, copies=("key", "size"), last=("at", "max"))
            found["new"] = ~found["key"].isin(seen.keys())
            payloads = found[~found["key"].str.startswith(H.SINGLE_RECORD)]
            seen |= {k: max(t, seen.get(k, t)) for k, t in zip(payloads["key"], payloads["last"].tolist(), strict=True)}
            yield found.drop(columns="last")
        oldest = max(seen.values(), default=0) - keep_for_s * 1_000_000
        seen = {k: t for k, t in seen.items() if t >= oldest}
        state.update((list(seen), list(seen.values())))

    deliveries = keyed.groupBy("group").applyInPandasWithState(
        work, DEDUP_SCHEMA, SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.table("dedup"), batch_id)

    return _start(deliveries, paths, "reading_dedup", each_batch)


def distinct_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """One row per payload from what :func:`reading_dedup_job` wrote, also if batches saw its copies out of order."""
    whole = read_batches(spark, path, DEDUP_SCHEMA).groupBy("key").agg(
        F.min(F.struct("at", "kafka_partition", "kafka_offset")).alias("first"), F.sum("copies").alias("copies"))
    return whole.select("first.kafka_partition", "first.kafka_offset", F.timestamp_micros("first.at").alias("kafka_ts"), "copies")


def gateway_silence_job(records: DataFrame, paths: JobPaths, gap: str = "30 minutes") -> StreamingQuery:
    """Gateway outages of more than ``gap`` of broker time.

    The state holds each gateway's unbroken stretches of records, so records can
    arrive in any order and a late one closes the gap it falls into.
    """
    stretches = _timed(records).where(F.col("gatewayID").isNotNull()).groupBy(
        "gatewayID", F.session_window("kafka_ts", gap)).agg(
        F.min(timestamp_ms("kafka_ts")).alias("start"), F.max(timestamp_ms("kafka_ts")).alias("end"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        H.silences(batch).write.mode("overwrite").parquet(paths.table("silence"))

    return _start(stretches, paths, "gateway_silence", each_batch, mode="complete")


def future_readings_job(records: DataFrame, paths: JobPaths) -> StreamingQuery:
    """Set aside the readings that jobs with a watermark leave out, as dated over an hour ahead."""
    ahead = H.with_skew(_timed(records)).where(F.col("skew_ms") > H.FUTURE_SKEW_MS)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.table("future_readings"), batch_id)

    return _start(ahead, paths, "future_readings", each_batch, checkpoint=f"{paths.root}/future_checkpoint")


SESSION_SCHEMA = ("gatewayID STRING, deviceID STRING, session_start TIMESTAMP, "
                  "session_end TIMESTAMP, readings BIGINT, volume DOUBLE")


def water_sessions_job(records: DataFrame, paths: JobPaths, gap_ms: int = 60_000) -> StreamingQuery:
    """Water flow sessions per meter on the stream, with Spark's session windows.

    Spark merges session windows that touch, so a new session starts after a gap
    of more than ``gap_ms``. Complete mode keeps every session in state, so a late
    reading still joins (or bridges) the sessions it belongs to. Only plausible
    device clocks are used.
    """
    sessions = U.metered_water(_timed(records)).withColumn("t", ms_to_timestamp("event_ts")).groupBy(
        "gatewayID", "deviceID", F.session_window("t", f"{gap_ms} milliseconds")).agg(
        F.min("event_ts").alias("first_ms"), F.max("event_ts").alias("last_ms"),
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("volume"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("gatewayID", "deviceID", ms_to_timestamp("first_ms").alias("session_start"),
                     ms_to_timestamp("last_ms").alias("session_end"), "readings", "volume"
                     ).write.mode("overwrite").parquet(paths.table("water_sessions"))

    return _start(sessions, paths, "water_sessions", each_batch, mode="complete")
