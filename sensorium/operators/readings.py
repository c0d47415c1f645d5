"""Decode raw topic records into typed readings.

One reading per record, broken records included: a payload that cannot be
read yields null fields rather than an error or a lost row. The decode is
pure column expressions over the record, so it runs unchanged on a batch
table and on a stream, and Spark fuses it with whatever follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions import payload as P
from sensorium.functions.timecols import ms_to_second

#: Columns of a decoded reading, after the record columns that are carried.
READING_COLUMNS = ("value", "type", "deviceID", "gatewayID", "event_ts", "ts")

RECORD_KEY = ("kafka_partition", "kafka_offset")


def decode_readings(messages: DataFrame, carry: Sequence[str] = RECORD_KEY,
                    with_payload: bool = False) -> DataFrame:
    """Decode every record into ``carry + value, type, deviceID, gatewayID, event_ts, ts``.

    ``value`` is a double (quoted numbers, NaN and Infinity included),
    ``event_ts`` epoch milliseconds (fractions truncated), ``ts`` the UTC
    timestamp of the whole second. With ``with_payload`` the raw payload is
    kept as text (``payload``) and bytes (``payload_bytes``) for status checks.
    """
    text = P.payload_text("value")
    carried = [F.col(c) for c in carry]
    extra = [text.alias("payload"), F.col("value").alias("payload_bytes")] if with_payload else []
    # A generator keeps later filters from being moved below it, where they would parse again. The second
    # one does the same for the typed fields, which later steps name many times.
    raw = messages.select(*carried, *extra, F.explode_outer(F.array(P.json_object(text))).alias("_fields"))
    fields = F.col("_fields")
    typed = F.struct(P.text_to_double(fields["value"]).alias("value"), *[fields[c].alias(c) for c in ("type", "deviceID", "gatewayID")],
                     P.text_to_epoch_ms(fields["event_ts"]).alias("event_ts"))
    out = raw.select(
        *[F.col(c) for c in carry],
        *([F.col("payload"), F.col("payload_bytes")] if with_payload else []),
        F.inline(F.array(typed)),
    )
    return out.withColumn("ts", ms_to_second("event_ts"))


def _fields() -> list[Column]:
    return [F.col(c) for c in ("value", "type", "deviceID", "gatewayID", "event_ts")]


def object_payload(payload: Column | str = "payload") -> Column:
    """True when a decoded record's payload is a JSON object.

    A record with any decoded field came from an object, so the extra JSON
    check runs only for records where every field is null.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    any_field = _fields()[0].isNotNull()
    for c in _fields()[1:]:
        any_field = any_field | c.isNotNull()
    return F.when(any_field, F.lit(True)).otherwise(P.is_json_object(text))


def reading_status(payload: Column | str = "payload") -> Column:
    """``unparsed`` / ``incomplete`` / ``ok`` for a decoded record.

    ``unparsed``: payload null, empty or not a JSON object. ``incomplete``: an
    object with one of the five fields decoding to null. Else ``ok``.
    """
    complete = _fields()[0].isNotNull()
    for c in _fields()[1:]:
        complete = complete & c.isNotNull()
    return (F.when(complete, F.lit("ok"))
            .when(object_payload(payload), F.lit("incomplete"))
            .otherwise(F.lit("unparsed")))


def landed_readings(messages: DataFrame) -> DataFrame:
    """Every record with its kafka columns, decoded fields, status and raw payload."""
    decoded = decode_readings(messages, carry=("kafka_partition", "kafka_offset", "kafka_ts"),
                              with_payload=True)
    return decoded.withColumn("status", reading_status("payload"))


LANDING_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_ts", "value", "type", "deviceID",
                   "gatewayID", "event_ts", "ts", "status")


def series_dedup(readings: DataFrame, with_kafka_ts: bool = False) -> DataFrame:
    """One reading per (gatewayID, deviceID, type, event_ts).

    The kept reading is the earliest delivery by (kafka_ts, kafka_partition,
    kafka_offset); ``copies`` counts readings of the key. This is a single
    hash aggregation with map-side combine: ``min_by`` over a struct keeps
    the earliest delivery, so a key repeated millions of times costs one
    buffer per task, not a sorted group.
    """
    keyed = readings.where(F.col("gatewayID").isNotNull() & F.col("deviceID").isNotNull()
                           & F.col("type").isNotNull() & F.col("event_ts").isNotNull())
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    kept = F.struct("value", "kafka_partition", "kafka_offset", "kafka_ts")
    agg = keyed.groupBy("gatewayID", "deviceID", "type", "event_ts").agg(
        F.min_by(kept, order).alias("k"), F.count(F.lit(1)).alias("copies"))
    return agg.select("gatewayID", "deviceID", "type", "event_ts",
                      F.col("k.value").alias("value"),
                      F.col("k.kafka_partition").alias("kafka_partition"),
                      F.col("k.kafka_offset").alias("kafka_offset"),
                      "copies", *([F.col("k.kafka_ts").alias("kafka_ts")] if with_kafka_ts else []))
