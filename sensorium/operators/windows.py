"""Water totals over event-time windows and the water alert.

Windows are epoch-aligned and hold ``ts`` in ``[start, end)``; grouping is by
window, gatewayID and deviceID, where a null id forms its own group. A
window's ``value_sum`` adds the non-null values (null when all are null, NaN
when any is NaN) and ``first_event_ts`` is the least event time of all its
readings.

Tumbling windows are one hash aggregation with map-side combine. Sliding
windows first total each device per slide-length pane, then hand every pane
to the ``length / slide`` windows that contain it: the fan-out happens after
the data has been reduced to one row per device and minute instead of once
per reading.

The alert keeps windows whose total is above ``window / period - slack``
(300 s / 2 s - 10 = 140 by default). A NaN total is above every number and
alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_SECONDS = 300
SLIDE_SECONDS = 60
REPORT_PERIOD_SECONDS = 2
SLACK = 10

WINDOW_COLUMNS = ("window_start", "window_end", "gatewayID", "deviceID", "value_sum",
                  "first_event_ts")


def water_threshold(window_seconds: int = WINDOW_SECONDS,
                    period_seconds: int = REPORT_PERIOD_SECONDS, slack: int = SLACK) -> int:
    """Readings a device sends per window at its reporting period, less some slack."""
    return window_seconds // period_seconds - slack


def water_readings(readings: DataFrame) -> DataFrame:
    """Readings of exact type ``water`` that have an event time."""
    return readings.where((F.col("type") == "water") & F.col("ts").isNotNull())


def window_totals(readings: DataFrame, window_seconds: int = WINDOW_SECONDS,
                  slide_seconds: int | None = None) -> DataFrame:
    """Water totals per window, gatewayID and deviceID.

    Works on batch and streaming input alike (``F.window`` on ``ts``).
    """
    water = water_readings(readings)
    if slide_seconds is None or slide_seconds == window_seconds:
        win = F.window("ts", f"{window_seconds} seconds")
        grouped = water.groupBy(win.alias("w"), "gatewayID", "deviceID")
        agg = grouped.agg(F.sum("value").alias("value_sum"),
                          F.min("event_ts").alias("first_event_ts"))
        return agg.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"),
                          "gatewayID", "deviceID", "value_sum", "first_event_ts")
    return _sliding_totals(water, window_seconds, slide_seconds)


def _sliding_totals(water: DataFrame, window_seconds: int, slide_seconds: int) -> DataFrame:
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    panes_per_window = window_seconds // slide_seconds
    pane = F.window("ts", f"{slide_seconds} seconds")
    panes = water.groupBy(pane.start.alias("pane"), "gatewayID", "deviceID").agg(
        F.sum("value").alias("pane_sum"), F.min("event_ts").alias("pane_first"))
    # A pane starting at p lies in the windows starting at p, p - slide, ...
    offsets = F.sequence(F.lit(0), F.lit(panes_per_window - 1))
    fanned = panes.select("*", F.explode(offsets).alias("k")).withColumn(
        "window_start",
        F.col("pane") - F.make_dt_interval(secs=F.col("k") * F.lit(slide_seconds)))
    agg = fanned.groupBy("window_start", "gatewayID", "deviceID").agg(
        F.sum("pane_sum").alias("value_sum"), F.min("pane_first").alias("first_event_ts"))
    return agg.select("window_start",
                      (F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds)))
                      .alias("window_end"),
                      "gatewayID", "deviceID", "value_sum", "first_event_ts")


def presence_slots(readings: DataFrame) -> DataFrame:
    """Sums per five-minute window, gateway, type and device of water readings and of motion.

    They hold all that :func:`alerts_with_presence` needs, and old ones change only by late readings.
    """
    moved = (F.col("type") == "motion") & (F.col("value") > 0) & ~F.isnan("value")
    slots = readings.where(F.col("ts").isNotNull() & ((F.col("type") == "water") | moved))
    device = F.when(F.col("type") == "water", F.col("deviceID")).alias("deviceID")
    return slots.groupBy(F.window("ts", f"{WINDOW_SECONDS} seconds").alias("w"), "gatewayID", "type", device).agg(
        F.sum("value").alias("value_sum"), F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"), F.count(F.lit(1)).alias("readings"))


def alerts_with_presence(slots: DataFrame, hours_before: int = 1) -> DataFrame:
    """Water alerts with the ``motions`` near their gateway since ``hours_before`` their window, and the last one."""
    flat = slots.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *slots.columns[1:])
    alerts = water_alerts(flat.where("type = 'water'"), ordered=False).select(*WINDOW_COLUMNS)
    since = F.col("window_start") - F.make_interval(hours=F.lit(hours_before))
    asked = alerts.select("gatewayID", "window_start").distinct().withColumn(
        "slot", F.explode(F.sequence(since, "window_start", F.make_interval(secs=F.lit(WINDOW_SECONDS)))))
    motion = flat.where("type = 'motion'").select("gatewayID", F.col("window_start").alias("slot"), "readings", "last_event_ts")
    found = asked.join(motion, ["gatewayID", "slot"]).groupBy("gatewayID", "window_start").agg(
        F.sum("readings").alias("motions"), F.max("last_event_ts").alias("last_motion_ts"))
    return alerts.join(found, ["gatewayID", "window_start"], "left").select(
        *WINDOW_COLUMNS, F.coalesce("motions", F.lit(0)).alias("motions"), "last_motion_ts")


def water_alerts(totals: DataFrame, threshold: float | None = None,
                 ordered: bool = True) -> DataFrame:
    """Windows whose total is above the threshold, in ascending window order."""
    limit = water_threshold() if threshold is None else threshold
    alerts = totals.where(F.col("value_sum") > F.lit(limit))
    if ordered:
        alerts = alerts.orderBy("window_start", "gatewayID", "deviceID")
    return alerts
