"""Jobs that follow single sensors: alert states that come and go, and sensors that are stuck.

Both publish one message per change instead of one per reading, and go on where they stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isfinite

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorium.functions.rules import THRESHOLD_TYPES
from sensorium.functions.timecols import MS_PER_DAY, MS_PER_HOUR, floor_to
from sensorium.operators import alerts as A
from sensorium.operators import enrich as E
from sensorium.operators import health as H
from sensorium.operators import sequences as S
from sensorium.sources.topics import publish
from sensorium.streaming.jobs import JobPaths, _start, _timed, _write_batch, read_batches

SERIES = ("gatewayID", "deviceID", "type")

# Alert states --------------------------------------------------------------------

STATE_CHANGE_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, gatewayID STRING, deviceID STRING, type STRING, "
                       "state STRING, value DOUBLE, event_ts BIGINT, raised_ts BIGINT")
LAST_READING_SCHEMA = ("gatewayID STRING, deviceID STRING, type STRING, kafka_ts TIMESTAMP, kafka_partition INT, "
                       "kafka_offset BIGINT, value DOUBLE, event_ts BIGINT, alerting BOOLEAN, raised_ts BIGINT")


def alert_state_job(records: DataFrame, settings: DataFrame, paths: JobPaths, topic: str = "events") -> StreamingQuery:
    """Publish when a sensor starts to break its limits and when it is back within them.

    A batch starts from the last reading of each series, which the batch before it stored, and stores
    its own. Two folders take turns, so a batch that is repeated after a crash finds what it started from.
    """
    readings = H.with_skew(_timed(records)).where(
        F.col("type").isin(*THRESHOLD_TYPES) & F.col("value").isNotNull() & ~F.isnan("value") & H.plausible_clock())
    columns = [c.split(" ")[0] for c in LAST_READING_SCHEMA.split(", ")]
    judged = A.mark_alerts(readings, settings, configured_only=True).withColumn("raised_ts", F.lit(None).cast("bigint"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = (spark.read.schema(LAST_READING_SCHEMA).parquet(paths.table(f"last_readings_{(batch_id - 1) % 2}"))
                if batch_id else spark.createDataFrame([], LAST_READING_SCHEMA))
        batch = batch.select(*columns).persist()
        states = S.state_changes(batch, last, SERIES).persist()
        states.groupBy(*SERIES).agg(F.max_by(F.struct(*columns[3:]), F.struct("is_new", "kafka_ts", "kafka_partition", "kafka_offset")).alias("r")) \
            .select(*SERIES, "r.*").write.mode("overwrite").parquet(paths.table(f"last_readings_{batch_id % 2}"))
        state = F.when(F.col("alerting"), "raised").otherwise("cleared")
        changes = states.where("changed").withColumn("state", state).select(*[c.split(" ")[0] for c in STATE_CHANGE_SCHEMA.split(", ")])
        _write_batch(changes, paths.table("alert_states"), batch_id)
        publish(E.to_message(changes), topic, paths.servers, paths.topic_folder, batch_id)
        states.unpersist()
        batch.unpersist()

    return _start(judged, paths, "alert_states", each_batch)


# Stuck sensors -------------------------------------------------------------------

#: Types whose sensors are watched, and how long one value has to last.
WATCHED_TYPES = ("gas", "temp", "humidity")
STUCK_MS = 6 * MS_PER_HOUR

#: Gateways are dealt out to so many states a bucket. Every state has a cost of its own, whatever it holds.
STATES = 256

KEPT_SCHEMA = ("gatewayID ARRAY<STRING>, deviceID ARRAY<STRING>, type ARRAY<STRING>, event_ts ARRAY<BIGINT>, at ARRAY<BIGINT>, kafka_partition ARRAY<BIGINT>, kafka_offset ARRAY<BIGINT>, "
               "value ARRAY<DOUBLE>")
KEPT = [c.split(" ")[0] for c in KEPT_SCHEMA.split(", ")]
EDGES_SCHEMA = ("gatewayID STRING, deviceID STRING, type STRING, bucket BIGINT, runs INT, "
                "first_value DOUBLE, first_from BIGINT, first_to BIGINT, first_readings BIGINT, "
                "last_value DOUBLE, last_from BIGINT, last_to BIGINT, last_readings BIGINT")
EDGES = [c.split(" ")[0] for c in EDGES_SCHEMA.split(", ")]
STUCK_SCHEMA = ("gatewayID STRING, deviceID STRING, type STRING, value DOUBLE, stuck_from BIGINT, stuck_to BIGINT, "
                "readings BIGINT")


def _edge_runs(readings: list[tuple[int, float]]) -> list:
    """Number of runs of equal values, then value, start, end and length of the first and of the last one.

    ``readings`` are pairs of time and value in order of time. Values that aren't finite don't count.
    """
    runs: list[list] = []
    for at, value in readings:
        if not isfinite(value):
            continue
        if runs and runs[-1][0] == value:
            runs[-1][2] = at
            runs[-1][3] += 1
        else:
            runs.append([value, at, at, 1])
    return [len(runs), *runs[0], *runs[-1]] if runs else [0] + [None] * 8


def stuck_sensor_job(records: DataFrame, paths: JobPaths, topic: str = "events", keep_ms: int = 3 * MS_PER_DAY) -> StreamingQuery:
    """Report sensors that repeat one value for six hours, each such run once.

    The states hold the readings of many gateways by buckets of six hours, so a run that counts reaches an
    edge of its bucket, and late readings only change their own bucket. Each batch writes the runs at
    the edges of the buckets of each series it changed; :func:`stuck_runs` puts them together. Buckets are forgotten
    ``keep_ms`` after their last reading came: a plausible reading is at most a day late.
    """
    timed = H.with_skew(_timed(records)).where(F.col("type").isin(*WATCHED_TYPES) & (F.col("skew_ms") >= -H.STALE_SKEW_MS))
    # The first delivery of a reading counts, also if its clock or value rules it out.
    usable = F.when(F.col("skew_ms") <= H.FUTURE_SKEW_MS, F.col("value"))
    keyed = timed.where("gatewayID IS NOT NULL AND deviceID IS NOT NULL").select(
        F.pmod(F.xxhash64("gatewayID"), F.lit(STATES)).alias("state"), *SERIES, floor_to("event_ts", STUCK_MS).alias("bucket"), "event_ts", F.unix_micros("kafka_ts").alias("at"),
        F.col("kafka_partition").cast("bigint"), "kafka_offset", F.coalesce(usable, F.lit(float("nan"))).alias("value"))

    def work(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # The first delivery of each time, by series and time.
        kept = {row[:4]: row[4:] for row in zip(*state.get, strict=True)} if state.exists else {}
        touched = set()
        for rows in batches:
            for row in zip(*[rows[c].tolist() for c in KEPT], strict=True):
                reading, delivery = row[:4], row[4:]
                touched.add(row[:3])
                if reading not in kept or delivery[:3] < kept[reading][:3]:
                    kept[reading] = delivery
        state.update(tuple(map(list, zip(*[(*reading, *delivery) for reading, delivery in kept.items()], strict=True))))
        state.setTimeoutDuration(keep_ms)
        series: dict[tuple, list] = {s: [] for s in touched}
        for (*of, at), delivery in sorted(kept.items()):
            if tuple(of) in series:
                series[tuple(of)].append((at, delivery[-1]))
        found = [[*s, key[1], *_edge_runs(readings)] for s, readings in series.items()]
        yield pd.DataFrame(found, columns=EDGES)

    edges = keyed.groupBy("state", "bucket").applyInPandasWithState(
        work, EDGES_SCHEMA, KEPT_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch, paths.table("value_runs"), batch_id)
        written = read_batches(spark, paths.table("value_runs"), EDGES_SCHEMA, with_batch=True)
        touched = written.where(F.col("batch") == batch_id).select(*SERIES).distinct()
        found = stuck_runs(written.join(touched, list(SERIES), "left_semi"))
        told = read_batches(spark, paths.table("reported"), STUCK_SCHEMA, with_batch=True).where(F.col("batch") < batch_id)
        n, t = found.alias("n"), told.alias("t")
        same = [F.col(f"n.{c}") == F.col(f"t.{c}") for c in (*SERIES, "value")]
        new = n.join(t, [*same, F.expr("t.stuck_from <= n.stuck_to AND t.stuck_to >= n.stuck_from")], "left_anti").persist()
        _write_batch(new, paths.table("reported"), batch_id)
        publish(E.to_message(new), topic, paths.servers, paths.topic_folder, batch_id)
        new.unpersist()

    # Without this, Spark runs empty batches for ever to look for state that has timed out.
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark = records.sparkSession
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return _start(edges, paths, "stuck_sensors", each_batch)
    finally:
        spark.conf.set(setting, before)


def stuck_runs(edges: DataFrame) -> DataFrame:
    """Runs of one value over six hours and more, from the edges that the batches of a job wrote."""
    latest = edges.groupBy(*SERIES, "bucket").agg(F.max_by(F.struct(*EDGES[4:]), "batch").alias("e")).select(*SERIES, "e.*")

    def run(which: str, opens: bool):
        return F.struct(*[F.col(f"{which}_{c}").alias(c) for c in ("value", "from", "to", "readings")], F.lit(opens).alias("opens"))

    ends = F.when(F.col("runs") == 1, F.array(run("first", False))).when(
        F.col("runs") > 1, F.array(run("first", False), run("last", True)))
    runs = S.joined_runs(latest.select(*SERIES, F.explode(ends).alias("r")).select(*SERIES, "r.*"), SERIES)
    return runs.where(F.col("to") - F.col("from") >= STUCK_MS).select(
        *SERIES, "value", F.col("from").alias("stuck_from"), F.col("to").alias("stuck_to"), "readings")
