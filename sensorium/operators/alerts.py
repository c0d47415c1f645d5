"""Judge readings against their device settings.

Settings are keyed by (deviceID, type, gatewayID), compared exactly; a null
key part never matches. The key is not unique: every matching settings row
pairs with the reading and is judged on its own, so a repeated row gives a
repeated alert.

Plan shape: both sides are filtered to the rule types and to non-null keys
before the join, so water, motion and door traffic never reaches the
exchange. The join itself is left to the planner: settings grow with the
fleet (several rows per thousand records), so a broadcast happens only when
Spark's size estimate is under ``spark.sql.autoBroadcastJoinThreshold``;
otherwise it is a sort-merge join whose skewed partitions adaptive
execution splits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.rules import THRESHOLD_TYPES, threshold_rule

SETTINGS_KEY = ("deviceID", "type", "gatewayID")
BOUNDS = ("threshold", "minThreshold", "maxThreshold")

#: Columns of a settings-joined reading and of a threshold alert.
ALERT_COLUMNS = ("kafka_partition", "kafka_offset", "deviceID", "type", "gatewayID", "value",
                 "event_ts", "threshold", "minThreshold", "maxThreshold", "label", "unit",
                 "updated_at")


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("deviceID").isNotNull() & F.col("type").isNotNull()
                    & F.col("gatewayID").isNotNull())


def settings_join(readings: DataFrame, settings: DataFrame,
                  types: tuple[str, ...] | None = None,
                  settings_columns: tuple[str, ...] = ("threshold", "minThreshold",
                                                       "maxThreshold", "label", "unit",
                                                       "updated_at"),
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Pair each reading with every settings row of its exact key (inner join).

    ``readings`` needs ``kafka_partition, kafka_offset`` and the five reading
    fields. With ``types`` both sides are first cut to those sensor types.
    ``carry`` names further columns of the readings to keep.
    """
    left = _keyed(readings.select("kafka_partition", "kafka_offset", *SETTINGS_KEY,
                                  "value", "event_ts", *carry))
    right = _keyed(settings.select(*SETTINGS_KEY, *settings_columns))
    if types:
        left = left.where(F.col("type").isin(*types))
        right = right.where(F.col("type").isin(*types))
    joined = left.join(right, list(SETTINGS_KEY), "inner")
    return joined.select("kafka_partition", "kafka_offset", *SETTINGS_KEY, "value", "event_ts",
                         *settings_columns, *carry)


def mark_alerts(readings: DataFrame, settings: DataFrame, configured_only: bool = False) -> DataFrame:
    """``readings`` with a flag ``alerting``: whether a reading breaks any settings row of its key.

    The few rows of a key are joined as one, so no reading is repeated or lost. With
    ``configured_only``, readings without settings are left out.
    """
    rows = _keyed(settings).where(F.col("type").isin(*THRESHOLD_TYPES)).groupBy(
        *[F.col(k).alias(f"_{k}") for k in SETTINGS_KEY]).agg(F.collect_list(F.struct(*BOUNDS)).alias("_rows"))
    same = reduce(and_, [F.col(k) == F.col(f"_{k}") for k in SETTINGS_KEY])
    broken = F.exists("_rows", lambda r: F.coalesce(threshold_rule(
        threshold=r["threshold"], min_threshold=r["minThreshold"], max_threshold=r["maxThreshold"]), F.lit(False)))
    how = "inner" if configured_only else "left"
    return readings.join(rows, same, how).select(*readings.columns, F.coalesce(broken, F.lit(False)).alias("alerting"))


def threshold_alerts(readings: DataFrame, settings: DataFrame, policy: str = "skip",
                     settings_columns: tuple[str, ...] = ("threshold", "minThreshold",
                                                          "maxThreshold", "label", "unit",
                                                          "updated_at"),
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Every reading-and-settings pair that breaks its rule; see :mod:`sensorium.functions.rules`."""
    joined = settings_join(readings, settings, types=THRESHOLD_TYPES,
                           settings_columns=settings_columns, carry=carry)
    return joined.where(threshold_rule(policy))
