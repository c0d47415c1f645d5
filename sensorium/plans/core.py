"""Batch queries of the three core jobs (alerts, enrichment, water), over a table folder.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import alerts as A
from sensorium.operators import enrich as E
from sensorium.operators import windows as W
from sensorium.operators.readings import decode_readings
from sensorium.session import use_utc
from sensorium.sources.tables import Tables

DECODE_COLUMNS = ("kafka_partition", "kafka_offset", "value", "type", "deviceID", "gatewayID",
                  "event_ts", "ts")


def readings_of(spark: SparkSession, base: str, carry=("kafka_partition", "kafka_offset")) -> DataFrame:
    use_utc(spark)
    return decode_readings(Tables(spark, base).messages(), carry=carry)


def decoded_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every record as one typed reading with its whole-second event time."""
    return readings_of(spark, base).select(*DECODE_COLUMNS)


def settings_join(spark: SparkSession, base: str) -> DataFrame:
    """Each reading paired with every settings row of its exact key."""
    return A.settings_join(readings_of(spark, base), Tables(spark, base).settings())


def threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Readings that break their device settings; null or NaN never alerts."""
    return A.threshold_alerts(readings_of(spark, base), Tables(spark, base).settings())


def alerts_null_as_zero(spark: SparkSession, base: str) -> DataFrame:
    """Threshold alerts where a missing value or bound counts as zero."""
    return A.threshold_alerts(readings_of(spark, base), Tables(spark, base).settings(),
                              policy="zero")


def geo_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its gateway's location; unmatched readings kept."""
    return E.geo_enrich(readings_of(spark, base), Tables(spark, base).profiles())


def encode_json(spark: SparkSession, base: str) -> DataFrame:
    """Each enriched reading as one JSON text message."""
    return E.encode_json(geo_enrich(spark, base))


def window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Water totals per device in five-minute tumbling windows."""
    return W.window_totals(readings_of(spark, base))


def window_totals_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Water totals per device in five-minute windows sliding every minute."""
    return W.window_totals(readings_of(spark, base), slide_seconds=W.SLIDE_SECONDS)


def water_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Tumbling windows whose water total is above 140, by window."""
    return W.water_alerts(window_totals(spark, base))


def water_alerts_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Sliding windows whose water total is above 140, by window."""
    return W.water_alerts(window_totals_sliding(spark, base))


def alerts_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Threshold alerts with the location of their gateway."""
    return E.with_location(threshold_alerts(spark, base), Tables(spark, base).profiles())


def water_alerts_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Water alerts with the location of their gateway."""
    alerts = W.water_alerts(window_totals(spark, base), ordered=False)
    return E.with_location(alerts, Tables(spark, base).profiles())


def settings_scan(spark: SparkSession, base: str) -> DataFrame:
    """The device settings lookup as the jobs read it."""
    return Tables(spark, base).settings()


def profile_scan(spark: SparkSession, base: str) -> DataFrame:
    """The gateway profiles lookup without its device lists, as enrichment reads it."""
    return Tables(spark, base).profiles().drop("deviceList")


def event_time(spark: SparkSession, base: str) -> DataFrame:
    """Decoded readings with the whole-second event time as UTC text."""
    from sensorium.functions.timecols import utc_text
    return readings_of(spark, base).withColumn("ts_text", utc_text("ts"))


def water_readings(spark: SparkSession, base: str) -> DataFrame:
    """Decoded readings of exact type water with an event time."""
    return W.water_readings(readings_of(spark, base))
