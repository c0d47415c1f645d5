"""Batch readers for the telemetry tables.

The four inputs are

* ``sensor_messages``: raw topic records (``kafka_partition``, ``kafka_offset``,
  ``kafka_ts``, ``topic``, ``msg_key``, ``value``), by far the largest;
* ``device_settings``: alert settings per (deviceID, type, gatewayID);
* ``settings_changes``: the change feed of those settings;
* ``gateway_profiles``: owner and location per gateway.

A *table folder* holds each of them as ``<name>.parquet``. Lookups that live
in a search index or another store are read through :func:`read_lookup`
with any Spark data source format.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "sensor_messages"
SETTINGS = "device_settings"
CHANGES = "settings_changes"
PROFILES = "gateway_profiles"

#: Schema of a raw topic record, as a Kafka source or an archive of it provides.
MESSAGE_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, "
                  "topic STRING, msg_key BINARY, value BINARY")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the table folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a table folder; Parquet scans prune and push filters."""
    return spark.read.parquet(table_path(base, name))


def read_lookup(spark: SparkSession, resource: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a lookup table from any data source.

    ``fmt`` is a Spark data source name: ``parquet`` for files, or a connector
    such as ``org.elasticsearch.spark.sql`` with ``resource`` naming the index
    and ``options`` carrying the node addresses.
    """
    return spark.read.format(fmt).options(**dict(options or {})).load(resource)


class Tables:
    """The four inputs of one table folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def messages(self) -> DataFrame:
        return read_table(self.spark, self.base, MESSAGES)

    def settings(self) -> DataFrame:
        return read_table(self.spark, self.base, SETTINGS)

    def changes(self) -> DataFrame:
        return read_table(self.spark, self.base, CHANGES)

    def profiles(self) -> DataFrame:
        return read_table(self.spark, self.base, PROFILES)
