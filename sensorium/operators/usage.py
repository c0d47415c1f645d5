"""Reporting aggregates over decoded readings: water use, batteries, activity.

Each report is one grouped aggregation. Counts, sums, min/max and
``max_by`` combine map-side, so the shuffle carries one partial row per
group and task whatever the skew of the input; exact distinct counts first
reduce to distinct (group, value) pairs the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.payload import KNOWN_TYPES
from sensorium.functions.timecols import MS_PER_HOUR, bucket_start, timestamp_ms, utc_day
from sensorium.operators.health import plausible_clock, with_skew
from sensorium.operators.windows import WINDOW_SECONDS, water_threshold


def finite(c: str = "value") -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & ~col.isin(float("inf"), float("-inf"))


def _timed_water(readings: DataFrame) -> DataFrame:
    return readings.where((F.col("type") == "water") & F.col("ts").isNotNull())


def metered_water(readings: DataFrame) -> DataFrame:
    """Water readings of known meters whose whole-second event time is plausible."""
    known = readings.where((F.col("type") == "water") & F.col("gatewayID").isNotNull()
                           & F.col("deviceID").isNotNull() & F.col("ts").isNotNull())
    return with_skew(known, timestamp_ms("ts")).where(plausible_clock())


def water_usage_hourly(readings: DataFrame) -> DataFrame:
    """Per meter and UTC hour: readings, flowing readings (value > 0) and volume."""
    return (_timed_water(readings)
            .groupBy("gatewayID", "deviceID",
                     bucket_start("event_ts", MS_PER_HOUR).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("value") > 0, 1)).alias("flowing"),
                 F.sum("value").alias("volume")))


def water_usage_daily_gateway(readings: DataFrame, totals: DataFrame) -> DataFrame:
    """Per gateway and UTC day: meters, readings, volume and the peak window total.

    ``totals`` are the five-minute window totals; NaN ranks above numbers.
    """
    daily = (_timed_water(readings).where(F.col("gatewayID").isNotNull())
             .groupBy("gatewayID", utc_day("event_ts").alias("day"))
             .agg(F.count_distinct("deviceID").alias("meters"),
                  F.count(F.lit(1)).alias("readings"),
                  F.sum("value").alias("volume")))
    peaks = (totals.where(F.col("gatewayID").isNotNull())
             .groupBy("gatewayID", utc_day(F.unix_millis("window_start")).alias("day"))
             .agg(F.max("value_sum").alias("peak_window_sum")))
    return daily.join(peaks, ["gatewayID", "day"], "left")


def daily_active_devices(readings: DataFrame) -> DataFrame:
    """Per gateway and UTC day: distinct devices, distinct (device, type), records."""
    return (readings.where(F.col("gatewayID").isNotNull() & F.col("deviceID").isNotNull()
                           & F.col("ts").isNotNull())
            .groupBy("gatewayID", utc_day("event_ts").alias("day"))
            .agg(F.count_distinct("deviceID").alias("devices"),
                 F.count_distinct("deviceID", "type").alias("series"),
                 F.count(F.lit(1)).alias("records")))


def battery_daily_min(readings: DataFrame) -> DataFrame:
    """Per battery and UTC day: lowest level, latest level and readings."""
    latest = F.struct("event_ts", "kafka_ts", "kafka_partition", "kafka_offset")
    return (readings.where((F.col("type") == "battery") & F.col("gatewayID").isNotNull()
                           & F.col("deviceID").isNotNull() & F.col("ts").isNotNull()
                           & F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy("gatewayID", "deviceID", utc_day("event_ts").alias("day"))
            .agg(F.min("value").alias("min_level"),
                 F.max_by("value", latest).alias("last_level"),
                 F.count(F.lit(1)).alias("readings")))


def reading_stats_by_type_day(readings: DataFrame) -> DataFrame:
    """Per known type and UTC day: records, finite values and their statistics."""
    v = F.when(finite(), F.col("value"))
    return (readings.where(F.col("ts").isNotNull() & F.col("type").isin(*KNOWN_TYPES))
            .groupBy("type", utc_day("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count(v).alias("finite"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("stddev_value")))


def hourly_type_pivot(readings: DataFrame) -> DataFrame:
    """Per gateway and UTC hour: mean of each climate and gas type, water volume.

    A pivot written as conditional aggregates over a fixed column list, so it
    needs no extra pass to discover the pivot values.
    """
    types = ("temp", "humidity", "gas", "battery", "water")
    base = readings.where(F.col("gatewayID").isNotNull() & F.col("ts").isNotNull() & finite()
                          & F.col("type").isin(*types))
    of = lambda t: F.when(F.col("type") == t, F.col("value"))  # a type's values, else null
    return (base.groupBy("gatewayID", bucket_start("event_ts", MS_PER_HOUR).alias("hour_start"))
            .agg(F.avg(of("temp")).alias("avg_temp"), F.avg(of("humidity")).alias("avg_humidity"),
                 F.avg(of("gas")).alias("avg_gas"), F.avg(of("battery")).alias("avg_battery"),
                 F.sum(of("water")).alias("water_volume")))


def alert_counts_by_gateway_day(alerts: DataFrame) -> DataFrame:
    """Per gateway and UTC day: alerts by rule, total and distinct devices."""
    t = F.col("type")
    return (alerts.where(F.col("event_ts").isNotNull())
            .groupBy("gatewayID", utc_day("event_ts").alias("day"))
            .agg(F.count(F.when(t == "gas", 1)).alias("gas"),
                 F.count(F.when(t == "battery", 1)).alias("battery"),
                 F.count(F.when(t.isin("temp", "humidity"), 1)).alias("band"),
                 F.count(F.lit(1)).alias("total"),
                 F.count_distinct("deviceID").alias("devices")))


def alert_counts_hourly(alerts: DataFrame) -> DataFrame:
    """Per UTC hour, gateway and type: alert rows and distinct devices."""
    return (alerts.where(F.col("event_ts").isNotNull())
            .groupBy(bucket_start("event_ts", MS_PER_HOUR).alias("hour_start"), "gatewayID", "type")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("deviceID").alias("devices")))


def alert_density_grid(alerts: DataFrame, latest: DataFrame) -> DataFrame:
    """Alerts per one-degree cell and UTC day at each gateway's current location."""
    places = latest.where(~F.col("tie") & F.col("latitude").isNotNull()
                          & F.col("longitude").isNotNull() & ~F.isnan("latitude")
                          & ~F.isnan("longitude")).select("gatewayID", "latitude", "longitude")
    placed = alerts.where(F.col("event_ts").isNotNull()).join(places, ["gatewayID"])
    return (placed.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                           F.floor("longitude").cast("int").alias("cell_lon"),
                           utc_day("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("gatewayID").alias("gateways")))


def unconfigured_series(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Rule-checked series that have no settings row, so they can never alert."""
    per_series = (readings.where(F.col("gatewayID").isNotNull() & F.col("deviceID").isNotNull()
                                 & F.col("type").isin("gas", "battery", "temp", "humidity"))
                  .groupBy("gatewayID", "deviceID", "type")
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.min("event_ts").alias("first_event_ts"),
                       F.max("event_ts").alias("last_event_ts")))
    return per_series.join(settings.select("gatewayID", "deviceID", "type"),
                           ["gatewayID", "deviceID", "type"], "left_anti")


def silent_devices(readings: DataFrame, settings: DataFrame, messages: DataFrame) -> DataFrame:
    """Configured series with no reading in the last day of data, or never.

    The reference time is the latest broker time of all records, a scalar
    subquery rather than a join.
    """
    key = ["deviceID", "type", "gatewayID"]
    configured = settings.where(F.col("deviceID").isNotNull() & F.col("type").isNotNull()
                                & F.col("gatewayID").isNotNull()).select(*key).distinct()
    last = (readings.where(F.col("event_ts").isNotNull()).groupBy(*key)
            .agg(F.max("event_ts").alias("last_event_ts")))
    as_of_ms = messages.agg(F.unix_millis(F.max("kafka_ts"))).scalar()
    joined = configured.join(last, key, "left")
    return joined.where(F.col("last_event_ts").isNull()
                        | (F.col("last_event_ts") < as_of_ms - F.lit(86_400_000)))


def gateway_day_parts(readings: DataFrame) -> DataFrame:
    """Sums from which :func:`gateway_day_summary` can be put together, whatever readings are still to come.

    One row per gateway, UTC day and device, and one for each five-minute window of a water meter.
    ``readings`` have a gateway, an event time and a flag ``alerting``.
    """
    water = F.when(F.col("type") == "water", bucket_start(timestamp_ms("ts"), WINDOW_SECONDS * 1000))
    return readings.groupBy("gatewayID", F.to_date("ts").alias("day"), "deviceID", water.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("alerting").alias("alerts"), F.sum("value").alias("value_sum"))


def gateway_day_summary(parts: DataFrame) -> DataFrame:
    """Per gateway and UTC day of event time: readings, devices, alerting readings and water alerts.

    ``parts`` are rows of :func:`gateway_day_parts`. Water windows never reach over midnight, so a
    day's summary needs the parts of that day alone.
    """
    windows = parts.groupBy("gatewayID", "day", "deviceID", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("readings", "alerts", "value_sum")])
    high = F.col("window_start").isNotNull() & (F.col("value_sum") > water_threshold())
    devices = windows.groupBy("gatewayID", "day", "deviceID").agg(
        F.sum("readings").alias("readings"), F.sum("alerts").alias("alerts"), F.count_if(high).alias("water_alerts"))
    return devices.groupBy("gatewayID", "day").agg(
        F.sum("readings").alias("readings"), F.count("deviceID").alias("devices"),
        F.sum("alerts").alias("alerts"), F.sum("water_alerts").alias("water_alerts"))
