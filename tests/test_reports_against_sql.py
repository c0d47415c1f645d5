"""Report queries against independent DuckDB SQL over the sf0.001 tables."""

from __future__ import annotations

import pytest

from sensorium.plans import reference_sql as R
from sensorium.plans import reports
from tests.helpers import duck_rows, spark_rows

CASES = [
    (reports.type_variant_report, R.TYPE_VARIANT_REPORT_SQL),
    (reports.clock_skew_readings, R.CLOCK_SKEW_READINGS_SQL),
    (reports.late_arrival_stats, R.LATE_ARRIVAL_STATS_SQL),
    (reports.reading_dedup, R.READING_DEDUP_SQL),
    (reports.daily_active_devices, R.DAILY_ACTIVE_DEVICES_SQL),
    (reports.water_usage_hourly, R.WATER_USAGE_HOURLY_SQL),
    (reports.battery_daily_min, R.BATTERY_DAILY_MIN_SQL),
    (reports.unconfigured_series, R.UNCONFIGURED_SERIES_SQL),
    (reports.gateways_without_profile, R.GATEWAYS_WITHOUT_PROFILE_SQL),
    (reports.settings_versions, R.SETTINGS_VERSIONS_SQL),
    (reports.alert_counts_by_gateway_day, R.ALERT_COUNTS_BY_GATEWAY_DAY_SQL),
    (reports.gateway_hourly_throughput, R.GATEWAY_HOURLY_THROUGHPUT_SQL),
    (reports.settings_key_conflicts, R.SETTINGS_KEY_CONFLICTS_SQL),
    (reports.settings_rule_gaps, R.SETTINGS_RULE_GAPS_SQL),
    (reports.profile_problems, R.PROFILE_PROBLEMS_SQL),
    (reports.device_not_in_profile_list, R.DEVICE_NOT_IN_PROFILE_LIST_SQL),
    (reports.silent_devices, R.SILENT_DEVICES_SQL),
    (reports.reading_stats_by_type_day, R.READING_STATS_BY_TYPE_DAY_SQL),
    (reports.hourly_type_pivot, R.HOURLY_TYPE_PIVOT_SQL),
    (reports.record_problem_counts, R.RECORD_PROBLEM_COUNTS_SQL),
    (reports.redelivery_rate_by_gateway, R.REDELIVERY_RATE_BY_GATEWAY_SQL),
    (reports.door_motion_transitions, R.DOOR_MOTION_TRANSITIONS_SQL),
    (reports.series_reporting_rate, R.SERIES_REPORTING_RATE_SQL),
    (reports.temp_rolling_hour_avg, R.TEMP_ROLLING_HOUR_AVG_SQL),
    (reports.alert_episodes, R.ALERT_EPISODES_SQL),
    (reports.climate_hourly_filled, R.CLIMATE_HOURLY_FILLED_SQL),
    (reports.alert_context, R.ALERT_CONTEXT_SQL),
    (reports.alerts_as_of_settings, R.ALERTS_AS_OF_SETTINGS_SQL),
    (reports.settings_change_impact, R.SETTINGS_CHANGE_IMPACT_SQL),
    (reports.water_sessions, R.WATER_FLOW_SESSIONS_SQL),
    (reports.gateway_silence, R.GATEWAY_SILENCE_GAPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_reference_sql(spark, duck, small, query, sql):
    df = query(spark, small)
    assert spark_rows(df) == duck_rows(duck, sql, df.columns)
