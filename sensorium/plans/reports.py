"""Batch reports over a table folder: feed health, settings, profiles, usage, estimates.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions.timecols import MS_PER_HOUR, floor_to, ms_to_timestamp, timestamp_ms
from sensorium.operators import estimates as X
from sensorium.operators import health as H
from sensorium.operators import outages as O
from sensorium.operators import profiles as PR
from sensorium.operators import sequences as S
from sensorium.operators import settings as ST
from sensorium.operators import usage as U
from sensorium.operators import windows as W
from sensorium.operators.alerts import threshold_alerts as threshold_alerts_of
from sensorium.operators.readings import decode_readings, series_dedup
from sensorium.operators.selection import exact_medians
from sensorium.plans.core import threshold_alerts
from sensorium.session import use_utc
from sensorium.sources.stores import written
from sensorium.sources.tables import Tables

_RECORD = ("kafka_partition", "kafka_offset", "kafka_ts")


def _decoded(spark: SparkSession, base: str, with_payload: bool = False) -> DataFrame:
    use_utc(spark)
    return decode_readings(Tables(spark, base).messages(), carry=_RECORD,
                           with_payload=with_payload)


# Feed health -----------------------------------------------------------------

def record_problem_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per payload problem kind."""
    return H.record_problem_counts(_decoded(spark, base, with_payload=True))


def type_variant_report(spark: SparkSession, base: str) -> DataFrame:
    """Every type text seen, how often, its normal form and the rule that accepts it."""
    return H.type_variants(_decoded(spark, base))


def clock_skew_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose device clock is over an hour ahead or a day behind the broker."""
    return H.clock_skew_readings(_decoded(spark, base))


def late_arrival_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per gateway, how late plausible readings reach the broker."""
    return H.late_arrival_stats(_decoded(spark, base))


def gateway_hourly_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Records and payload bytes per gateway and broker hour."""
    return H.gateway_hourly_throughput(_decoded(spark, base, with_payload=True))


def redelivery_rate_by_gateway(spark: SparkSession, base: str) -> DataFrame:
    """Per gateway: records, redelivered copies and their rate."""
    return H.redelivery_rate_by_gateway(_decoded(spark, base, with_payload=True))


def reading_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One reading per series and event time, the earliest delivery kept."""
    return series_dedup(_decoded(spark, base))


def _plausible_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated readings whose kept delivery has a plausible device clock."""
    dedup = series_dedup(_decoded(spark, base), with_kafka_ts=True)
    skew = F.try_subtract("event_ts", timestamp_ms("kafka_ts"))
    return dedup.withColumn("skew_ms", skew).where(H.plausible_clock())


# Settings --------------------------------------------------------------------

def settings_versions(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals per settings key from the change feed."""
    return ST.settings_versions(Tables(spark, base).changes())


def settings_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Settings keys stored more than once and whether their copies disagree."""
    return ST.key_conflicts(Tables(spark, base).settings())


def settings_rule_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Settings rows that can never alert or that test an inverted band."""
    return ST.rule_gaps(Tables(spark, base).settings())


def alerts_as_of_settings(spark: SparkSession, base: str) -> DataFrame:
    """Readings judged against the settings in force at their own event time."""
    return _alerts_in_force(spark, base, F.col("event_ts"))


def alerts_at_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Readings judged against the settings in force when their record arrived."""
    return _alerts_in_force(spark, base, timestamp_ms("kafka_ts"))


def settings_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """For every settings edit, how many alerts it added or silenced while it was in force."""
    t = Tables(spark, base)
    return ST.change_impact(_decoded(spark, base), t.settings(), t.changes())


def _alerts_in_force(spark: SparkSession, base: str, at_ms) -> DataFrame:
    from sensorium.functions.rules import THRESHOLD_TYPES, threshold_rule
    t = Tables(spark, base)
    readings = (_decoded(spark, base).where(F.col("type").isin(*THRESHOLD_TYPES))
                .select("kafka_partition", "kafka_offset", "kafka_ts", "deviceID", "type",
                        "gatewayID", "value", "event_ts"))
    paired = ST.settings_in_force(readings, t.settings(), t.changes(), at_ms)
    return paired.where(threshold_rule()).select(
        "kafka_partition", "kafka_offset", "deviceID", "type", "gatewayID", "value", "event_ts",
        "threshold", "minThreshold", "maxThreshold")


# Profiles --------------------------------------------------------------------

def profile_latest(spark: SparkSession, base: str) -> DataFrame:
    """One current profile per gateway: the most recently saved."""
    return PR.latest_profiles(Tables(spark, base).profiles()).drop("tie")


def profile_problems(spark: SparkSession, base: str) -> DataFrame:
    """Profile rows with identity or location problems."""
    return PR.profile_problems(Tables(spark, base).profiles())


def device_not_in_profile_list(spark: SparkSession, base: str) -> DataFrame:
    """Devices reporting through a gateway whose profile does not list them."""
    return PR.devices_not_listed(_decoded(spark, base), Tables(spark, base).profiles())


def gateways_without_profile(spark: SparkSession, base: str) -> DataFrame:
    """Reporting gateways that have no profile."""
    return PR.gateways_without_profile(_decoded(spark, base), Tables(spark, base).profiles())


def unconfigured_series(spark: SparkSession, base: str) -> DataFrame:
    """Rule-checked series with no settings row."""
    return U.unconfigured_series(_decoded(spark, base), Tables(spark, base).settings())


def silent_devices(spark: SparkSession, base: str) -> DataFrame:
    """Configured series with no reading in the last day of data, or never."""
    t = Tables(spark, base)
    return U.silent_devices(_decoded(spark, base), t.settings(), t.messages())


# Usage and alert reports -----------------------------------------------------

def water_usage_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly water use per meter."""
    return U.water_usage_hourly(_decoded(spark, base))


def water_usage_daily_gateway(spark: SparkSession, base: str) -> DataFrame:
    """Daily water use per gateway with the peak five-minute total."""
    readings = _decoded(spark, base)
    return U.water_usage_daily_gateway(readings, W.window_totals(readings))


def daily_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices and series reporting per gateway and day."""
    return U.daily_active_devices(_decoded(spark, base))


def battery_daily_min(spark: SparkSession, base: str) -> DataFrame:
    """Daily lowest and latest battery level per device."""
    return U.battery_daily_min(_decoded(spark, base))


def reading_stats_by_type_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily value statistics per sensor type."""
    return U.reading_stats_by_type_day(_decoded(spark, base))


def hourly_type_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per gateway and hour, the mean of each climate type and the water volume."""
    return U.hourly_type_pivot(_decoded(spark, base))


def alert_counts_by_gateway_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily threshold-alert counts per gateway by rule."""
    return U.alert_counts_by_gateway_day(threshold_alerts(spark, base))


def alert_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly threshold-alert counts per gateway and type."""
    return U.alert_counts_hourly(threshold_alerts(spark, base))


def alert_density_grid(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per one-degree map cell and day at the gateways' current locations."""
    latest = PR.latest_profiles(Tables(spark, base).profiles())
    return U.alert_density_grid(threshold_alerts(spark, base), latest)


# Sequences -------------------------------------------------------------------

def door_motion_transitions(spark: SparkSession, base: str) -> DataFrame:
    """State changes of door and motion sensors."""
    series = ["gatewayID", "deviceID", "type"]
    dedup = series_dedup(_decoded(spark, base)).where(
        F.col("type").isin("door", "motion") & F.col("value").isNotNull() & ~F.isnan("value"))
    prev = S.previous_in_series(dedup, series, "event_ts", carry=["value"])
    return prev.where(F.col("prev_event_ts").isNotNull()
                      & (F.col("value") != F.col("prev_value"))).select(
        *series, "event_ts", F.col("prev_value").alias("old_value"),
        F.col("value").alias("new_value"), "prev_event_ts")


def alert_episodes(spark: SparkSession, base: str, quiet_ms: int = 900_000) -> DataFrame:
    """Repeated alerts of a series merged into episodes split by fifteen quiet minutes."""
    series = ["gatewayID", "deviceID", "type"]
    alerts = threshold_alerts(spark, base).where(F.col("event_ts").isNotNull())
    episodes = S.sessions(alerts, series, "event_ts", quiet_ms, {
        "alerts": (F.sum, F.lit(1)), "min_value": (F.min, F.col("value")), "max_value": (F.max, F.col("value"))})
    return episodes.withColumnsRenamed({"start": "episode_start", "end": "episode_end"})


def water_sessions(spark: SparkSession, base: str, gap_ms: int = 60_000) -> DataFrame:
    """Flow sessions per water meter, split by a minute of silence (plausible clocks)."""
    found = S.sessions(U.metered_water(_decoded(spark, base)), ["gatewayID", "deviceID"], "event_ts", gap_ms,
                       {"readings": (F.sum, F.lit(1)), "volume": (F.sum, F.col("value"))})
    return found.select("gatewayID", "deviceID", ms_to_timestamp("start").alias("session_start"),
                        ms_to_timestamp("end").alias("session_end"), "readings", "volume")


def water_flow_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Water sessions lasting five minutes or more with at least 100 readings."""
    duration = timestamp_ms("session_end") - timestamp_ms("session_start")
    return (water_sessions(spark, base).withColumn("duration_ms", duration)
            .where((F.col("duration_ms") >= 300_000) & (F.col("readings") >= 100)))


def gateway_silence(spark: SparkSession, base: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Stretches of over thirty minutes of broker time with no record from a gateway."""
    records = _decoded(spark, base).where(F.col("gatewayID").isNotNull()).select(
        "gatewayID", timestamp_ms("kafka_ts").alias("broker_ms"))
    return H.silences(S.sessions(records, ["gatewayID"], "broker_ms", gap_ms, {}))


def shared_outages(spark: SparkSession, base: str) -> DataFrame:
    """For each gateway outage, how many neighbouring gateways there are and were silent too."""
    reporting = _decoded(spark, base).where(F.col("gatewayID").isNotNull()).select("gatewayID").distinct()
    places = O.gateway_places(PR.latest_profiles(Tables(spark, base).profiles()))
    return O.shared_outages(gateway_silence(spark, base), places, reporting)


def nearest_working_gateway(spark: SparkSession, base: str) -> DataFrame:
    """For each gateway silent for a day, the nearest one that still works."""
    tables = Tables(spark, base)
    last = _decoded(spark, base).where(F.col("gatewayID").isNotNull()).groupBy("gatewayID").agg(F.max("kafka_ts").alias("last_kafka_ts"))
    as_of = tables.messages().agg(F.max("kafka_ts")).scalar()
    return O.nearest_working(last, O.gateway_places(PR.latest_profiles(tables.profiles())), as_of)


def series_reporting_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per series: readings, first and last event time and the median gap."""
    series = ["gatewayID", "deviceID", "type"]
    # Stored, since spans and gaps are both found in them.
    times = written(series_dedup(_decoded(spark, base)).select(*series, "event_ts"), "reading-times")
    spans = times.groupBy(*series).agg(F.count(F.lit(1)).alias("readings"), F.min("event_ts").alias("first_event_ts"),
                                       F.max("event_ts").alias("last_event_ts"))
    gaps = S.previous_in_series(times, series, "event_ts").select(*series, (F.col("event_ts") - F.col("prev_event_ts")).alias("gap"))
    medians = exact_medians(gaps, series, "gap").withColumnRenamed("median", "median_gap_ms")
    return spans.join(medians, series, "left")


def sensor_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Gas, temperature and humidity sensors whose level shifted for good, with when and by how much."""
    levels = _plausible_dedup(spark, base).where(F.col("type").isin("gas", "temp", "humidity") & U.finite())
    return S.level_shifts(levels, ["gatewayID", "deviceID", "type"], "event_ts", "value")


def climate_hourly_filled(spark: SparkSession, base: str) -> DataFrame:
    """Hourly temperature and humidity per device without gaps; silent hours carry the last average."""
    series = ["gatewayID", "deviceID", "type"]
    climate = _plausible_dedup(spark, base).where(F.col("type").isin("temp", "humidity") & U.finite())
    hours = climate.groupBy(*series, floor_to("event_ts", MS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value"))
    following = F.lead("hour").over(Window.partitionBy(*series).orderBy("hour"))
    until = F.coalesce(following - MS_PER_HOUR, F.col("hour"))
    filled = hours.withColumn("until", until).select("*", F.explode(
        F.sequence("hour", "until", F.lit(MS_PER_HOUR).cast("bigint"))).alias("at"))
    return filled.select(*series, ms_to_timestamp("at").alias("hour_start"),
                         F.when(F.col("at") == F.col("hour"), F.col("readings")).otherwise(0).alias("readings"), "avg_value")


def alert_context(spark: SparkSession, base: str) -> DataFrame:
    """Each alerting record with its gateway's latest door, motion and power readings at that time."""
    order = ["event_ts", "_alert", "kafka_ts", "kafka_partition", "kafka_offset"]
    readings = _decoded(spark, base).where(F.col("gatewayID").isNotNull() & F.col("event_ts").isNotNull())
    settings = Tables(spark, base).settings()
    alerts = threshold_alerts_of(readings, settings).select(
        F.col("kafka_partition").alias("_p"), F.col("kafka_offset").alias("_o")).distinct()
    judged = readings.join(alerts, (F.col("kafka_partition") == F.col("_p")) & (F.col("kafka_offset") == F.col("_o")), "left")
    context = ("door", "motion", "power")
    judged = judged.withColumn("_alert", F.col("_p").isNotNull()).where(
        F.col("_alert") | F.col("type").isin(*context) & U.finite())
    latest = {kind: F.when((F.col("type") == kind) & U.finite(), F.struct("value", "event_ts")) for kind in context}
    found = S.latest_of_each(judged, ["gatewayID"], order, latest).where("_alert")
    columns = [F.col(f"{kind}.{c}").alias(f"{kind}_{name}") for kind in context for c, name in (("value", "value"), ("event_ts", "ts"))]
    return found.select("kafka_partition", "kafka_offset", "gatewayID", "deviceID", "type", "value", "event_ts", *columns)


def temp_rolling_hour_avg(spark: SparkSession, base: str) -> DataFrame:
    """Each temperature reading with its device's mean over the preceding hour."""
    dedup = series_dedup(_decoded(spark, base)).where((F.col("type") == "temp") & U.finite())
    framed = S.trailing_frame(dedup, ["gatewayID", "deviceID"], "event_ts", MS_PER_HOUR, "value")
    return framed.select("gatewayID", "deviceID", "event_ts", "value",
                         F.col("frame_mean").alias("avg_1h"), F.col("frame_count").alias("n_1h"))


# Estimates and models --------------------------------------------------------

def approx_distinct_devices_per_gateway_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct devices per gateway and day (HyperLogLog++)."""
    return X.approx_distinct_devices(_decoded(spark, base))


def approx_value_quantiles_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, p95 and p99 of values per sensor type."""
    return X.value_quantiles_by_type(_decoded(spark, base))


def heavy_hitter_devices(spark: SparkSession, base: str) -> DataFrame:
    """The twenty devices sending the most records."""
    return X.heavy_hitters(_decoded(spark, base))


def threshold_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Suggested gas ceilings and battery floors per gateway."""
    return X.threshold_recommendations(_decoded(spark, base))


def battery_depletion_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Linear battery fit per device and the days until it reaches zero."""
    return X.battery_depletion(_plausible_dedup(spark, base))


def device_baseline_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Readings far from their series' median, in median absolute deviations."""
    return X.baseline_anomalies(series_dedup(_decoded(spark, base)))


def gateway_location_clusters(spark: SparkSession, base: str) -> DataFrame:
    """k-means regional clusters of the gateways' current locations."""
    return X.location_clusters(PR.latest_profiles(Tables(spark, base).profiles()))


def anomaly_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every reading scored against its gateway's learned normal behaviour."""
    return X.anomaly_scores(_decoded(spark, base))


def water_usage_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-day water volume per meter."""
    return X.water_usage_forecast(_plausible_dedup(spark, base))
