"""Health of the sensor feed: payload problems, clocks, lateness, copies.

All of these are single-pass aggregations over decoded records with
map-side combine, so a gateway that carries a large share of the feed is
reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions import payload as P
from sensorium.functions.rules import rule_name
from sensorium.functions.timecols import MS_PER_DAY, MS_PER_HOUR, bucket_start, timestamp_ms
from sensorium.operators.readings import object_payload

FUTURE_SKEW_MS = MS_PER_HOUR
STALE_SKEW_MS = MS_PER_DAY


def problem_kinds(decoded: DataFrame) -> DataFrame:
    """One row per record and payload problem (a record may have several or none).

    ``decoded`` is :func:`sensorium.operators.readings.decode_readings` with
    ``with_payload=True`` and the raw ``payload_bytes`` column carried.
    """
    is_object = object_payload()

    def obj(c: str, name: str):
        return F.when(is_object & F.col(c).isNull(), F.lit(name))

    finite = ~F.isnan("value") & ~F.col("value").isin(float("inf"), float("-inf"))
    problems = F.array(
        F.when(F.col("payload_bytes").isNull(), F.lit("null_payload")),
        F.when(F.octet_length("payload_bytes") == 0, F.lit("empty_payload")),
        F.when((F.octet_length("payload_bytes") > 0) & ~is_object, F.lit("not_object")),
        obj("value", "no_value"), obj("type", "no_type"), obj("deviceID", "no_device"),
        obj("gatewayID", "no_gateway"), obj("event_ts", "no_event_ts"),
        F.when(F.col("type").isNotNull() & ~F.col("type").isin(*P.KNOWN_TYPES), F.lit("odd_type")),
        F.when(F.col("value").isNotNull() & ~finite, F.lit("not_finite")),
    )
    return decoded.select("kafka_partition", "kafka_offset",
                          F.explode(F.array_compact(problems)).alias("problem"))


def record_problem_counts(decoded: DataFrame) -> DataFrame:
    """Records per problem kind that occurs."""
    return problem_kinds(decoded).groupBy("problem").agg(F.count(F.lit(1)).alias("records"))


def type_variants(decoded: DataFrame) -> DataFrame:
    """Every distinct type text with its record count, normal form and rule."""
    agg = decoded.groupBy("type").agg(F.count(F.lit(1)).alias("records"))
    normalized = F.lower(F.regexp_replace("type", r"^\s+|\s+$", ""))
    return agg.select("type", "records", normalized.alias("normalized"),
                      rule_name("type").alias("rule"))


def with_skew(decoded: DataFrame, event_ms: str | Column = "event_ts") -> DataFrame:
    """Add ``broker_ms`` (kafka_ts in epoch ms) and ``skew_ms``, by how much ``event_ms`` is later."""
    return (decoded.withColumn("broker_ms", timestamp_ms("kafka_ts"))
            .withColumn("skew_ms", F.try_subtract(event_ms, "broker_ms")))


def plausible_clock(skew: str = "skew_ms") -> F.Column:
    """Event time at most an hour after and at most a day before broker arrival."""
    return F.col(skew).between(-STALE_SKEW_MS, FUTURE_SKEW_MS)


def clock_skew_readings(decoded: DataFrame) -> DataFrame:
    """Readings whose device clock is more than an hour ahead or a day behind."""
    skewed = with_skew(decoded.where(F.col("event_ts").isNotNull()))
    kind = (F.when(F.col("skew_ms") > FUTURE_SKEW_MS, F.lit("future"))
            .when(F.col("skew_ms") < -STALE_SKEW_MS, F.lit("stale")))
    return (skewed.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("kafka_partition", "kafka_offset", "gatewayID", "deviceID", "type",
                    "event_ts", "kafka_ts", "skew_ms", "kind"))


def late_arrival_stats(decoded: DataFrame) -> DataFrame:
    """Per gateway, how late plausible readings reach the broker."""
    timed = with_skew(decoded.where(F.col("gatewayID").isNotNull()
                                    & F.col("event_ts").isNotNull()))
    lag = -F.col("skew_ms")
    return (timed.where(plausible_clock())
            .groupBy("gatewayID")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(lag > 10_000, 1)).alias("late_10s"),
                 F.count(F.when(lag > MS_PER_HOUR, 1)).alias("late_1h"),
                 F.max(lag).alias("max_lag_ms"),
                 F.avg(lag).alias("mean_lag_ms")))


def gateway_hourly_throughput(decoded: DataFrame) -> DataFrame:
    """Records and payload bytes per gateway and broker hour."""
    size = F.coalesce(F.octet_length("payload_bytes"), F.lit(0)).cast("bigint")
    hour = bucket_start(timestamp_ms("kafka_ts"), MS_PER_HOUR)
    return (decoded.select("gatewayID", hour.alias("hour_start"), size.alias("size"))
            .groupBy("gatewayID", "hour_start")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("size").alias("bytes"),
                 F.max("size").alias("max_bytes")))


def payload_copies(decoded: DataFrame) -> DataFrame:
    """One row per distinct JSON-object payload: its ``first`` delivery and the ``copies`` carrying it.

    Every record that is no JSON object stays on its own. Copies are byte-equal
    payloads, and so have one ``gatewayID``. Records are grouped by the payload's
    length and SHA-256 digest, so the shuffle moves no payloads. The first delivery
    is the least (kafka_ts, kafka_partition, kafka_offset).
    """
    return decoded.groupBy(copy_key().alias("key")).agg(
        F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"), F.any_value("gatewayID").alias("gatewayID"))


#: Keys of records that are no copies of anything start with this.
SINGLE_RECORD = "record:"


def copy_key() -> Column:
    """Text that is equal for copies of a payload, and for other records only for the record itself."""
    digest = F.concat_ws(":", F.octet_length("payload_bytes"), F.sha2("payload_bytes", 256))
    return F.when(object_payload(), digest).otherwise(
        F.concat(F.lit(SINGLE_RECORD), F.concat_ws(":", "kafka_partition", "kafka_offset")))


def redelivery_rate_by_gateway(decoded: DataFrame) -> DataFrame:
    """Per decoded gatewayID: records, redelivered copies and their rate."""
    counts = payload_copies(decoded).groupBy("gatewayID").agg(
        F.sum("copies").alias("records"), F.sum(F.col("copies") - 1).alias("redelivered"))
    return counts.withColumn("rate", F.col("redelivered") / F.col("records"))


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """Records left after dropping redelivered copies of JSON-object payloads."""
    return payload_copies(decoded).select("first.kafka_partition", "first.kafka_offset", "first.kafka_ts", "copies")


def silences(sessions: DataFrame) -> DataFrame:
    """The time between one session of a gateway's records (``start``, ``end`` in epoch ms) and the next."""
    before = F.lag("end").over(Window.partitionBy("gatewayID").orderBy("start"))
    gaps = sessions.withColumn("before", before).where("before is not null")
    return gaps.select("gatewayID", F.timestamp_millis("before").alias("silent_from"),
                       F.timestamp_millis("start").alias("silent_to"),
                       F.floor((F.col("start") - F.col("before")) / 60_000).cast("bigint").alias("minutes"))
