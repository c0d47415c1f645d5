"""Spark queries against the DuckDB reference SQL over the sf0.001 tables."""

from __future__ import annotations

import pytest

from sensorium.plans import core, reference_sql as R
from tests.helpers import duck_rows, spark_rows

CASES = [
    (core.decoded_readings, R.DECODE_READINGS_SQL),
    (core.settings_join, R.SETTINGS_JOIN_SQL),
    (core.threshold_alerts, R.THRESHOLD_ALERTS_SQL),
    (core.alerts_null_as_zero, R.ALERTS_NULL_AS_ZERO_SQL),
    (core.geo_enrich, R.GEO_ENRICH_SQL),
    (core.window_totals, R.WINDOW_TOTALS_SQL),
    (core.window_totals_sliding, R.WINDOW_TOTALS_SLIDING_SQL),
    (core.water_alerts, R.WATER_ALERTS_SQL),
    (core.water_alerts_sliding, R.WATER_ALERTS_SLIDING_SQL),
    (core.alerts_enriched, R.ALERTS_ENRICHED_SQL),
    (core.water_alerts_enriched, R.WATER_ALERTS_ENRICHED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, duck, small, query, sql):
    df = query(spark, small)
    assert spark_rows(df) == duck_rows(duck, sql, df.columns)


def test_water_alerts_come_in_window_order(spark, small):
    starts = [r["window_start"] for r in core.water_alerts(spark, small).collect()]
    assert starts == sorted(starts)


def test_enrichment_keeps_every_record(spark, small):
    records = core.decoded_readings(spark, small).count()
    enriched = core.geo_enrich(spark, small)
    assert enriched.select("kafka_partition", "kafka_offset").distinct().count() == records
