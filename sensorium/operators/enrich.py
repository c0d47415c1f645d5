"""Attach gateway locations and encode rows as JSON messages.

A row pairs with every profile of its exact gatewayID (left outer join), so
rows without a profile keep null location columns and gateways with two
profiles give two rows. The location columns are copied as stored; no
geometry is computed.

Profiles are a few rows per ten thousand records. The planner broadcasts
them while their estimated size is under the broadcast threshold and falls
back to a sort-merge join beyond it; adaptive execution splits the
partition of a gateway that carries a large share of all records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.timecols import utc_text

LOCATION_COLUMNS = ("geo_location", "latitude", "longitude")

ENRICHED_COLUMNS = ("kafka_partition", "kafka_offset", "gatewayID", "value", "type", "deviceID",
                    "event_ts", "ts", "geo_location", "latitude", "longitude")


def with_location(rows: DataFrame, profiles: DataFrame, key: str = "gatewayID") -> DataFrame:
    """``rows`` plus the location columns of every matching profile (left join)."""
    locations = profiles.select(key, *LOCATION_COLUMNS).where(F.col(key).isNotNull())
    return rows.join(locations, [key], "left").select(*rows.columns, *LOCATION_COLUMNS)


def geo_enrich(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Decoded readings with their gateway's location and ``ts`` as UTC text."""
    base = readings.select("kafka_partition", "kafka_offset", "gatewayID", "value", "type",
                           "deviceID", "event_ts", utc_text("ts").alias("ts"))
    return with_location(base, profiles).select(*ENRICHED_COLUMNS)


def to_message(df: DataFrame, columns: Sequence[str] | None = None,
               name: str = "message") -> DataFrame:
    """Add one JSON object per row holding its non-null columns.

    ``to_json`` leaves null fields out, writes timestamps as ISO-8601 text and
    escapes text as JSON, so parsing the message back gives the same values.
    """
    cols = list(columns or df.columns)
    return df.withColumn(name, F.to_json(F.struct(*cols),
                                         {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}))


def encode_json(enriched: DataFrame) -> DataFrame:
    """One JSON message per enriched reading, paired by its record key."""
    return to_message(enriched, ENRICHED_COLUMNS).select("kafka_partition", "kafka_offset",
                                                         "message")
