"""A readings table that stays small: recent readings whole, older ones summed up by the hour.

The table has a partition for each run and day of event time. A partition holds either readings or
hourly sums, so a run that is loaded again replaces exactly what it wrote, and a day that grows old is
rewritten once. Late readings of an old day come as sums of their own run; reading the table adds them up.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.readings import landed_readings
from sensorium.operators.usage import finite
from sensorium.sources.stores import partition_values, path_exists, written

RETAINED_SCHEMA = ("gatewayID STRING, deviceID STRING, type STRING, start TIMESTAMP, kafka_partition INT, kafka_offset BIGINT, "
                   "readings BIGINT, value_sum DOUBLE, min_value DOUBLE, max_value DOUBLE")
COLUMNS = [c.split(" ")[0] for c in RETAINED_SCHEMA.split(", ")]
HOUR = ["gatewayID", "deviceID", "type", "start"]


def _by_hour(readings: DataFrame) -> DataFrame:
    value = F.when(finite("value_sum"), F.col("value_sum"))
    sums = readings.withColumn("start", F.date_trunc("hour", "start")).groupBy(*HOUR, "run", "day").agg(
        F.sum("readings").alias("readings"), F.sum(value).alias("value_sum"), F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    return sums.select(*HOUR, F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("bigint").alias("kafka_offset"),
                       *COLUMNS[6:], "run", "day")


def _write(rows: DataFrame, table: str) -> None:
    (rows.write.partitionBy("run", "day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table))


def load_readings(records: DataFrame, run: date, table: str, whole_days: int = 7) -> None:
    """Load the records of one day, and sum up the days that are now over ``whole_days`` before the latest one.

    Only complete readings with a valid time are kept. Days are summed up before the new records are
    written, so a load that failed halfway can be repeated.
    """
    spark, span = records.sparkSession, timedelta(days=whole_days)
    latest = None
    if path_exists(spark, table):
        latest = max(map(date.fromisoformat, partition_values(spark, table, "run")), default=None)
        if latest and latest < run:
            stored = spark.read.schema(f"{RETAINED_SCHEMA}, run DATE, day DATE").parquet(table)
            aged = stored.where((F.col("day") >= latest - span) & (F.col("day") < run - span) & F.col("kafka_offset").isNotNull())
            _write(written(_by_hour(aged), "aged-days"), table)
    limit = max(run, latest or run) - span
    # Kept on disk, so that both writes share one pass over the records and tasks need no more memory.
    landed = landed_readings(records).where("status = 'ok' AND ts IS NOT NULL").select(
        *HOUR[:3], "ts", "value", "kafka_partition", "kafka_offset").persist(StorageLevel.DISK_ONLY)
    whole = landed.select(
        *HOUR[:3], F.col("ts").alias("start"), "kafka_partition", "kafka_offset", F.lit(1).cast("bigint").alias("readings"),
        *[F.col("value").alias(c) for c in COLUMNS[7:]], F.lit(run).alias("run"), F.to_date("ts").alias("day"))
    # One after the other: if one job had both parts, two executors could read the same records at once.
    _write(whole.where(F.col("day") >= limit), table)
    _write(_by_hour(whole.where(F.col("day") < limit)), table)
    landed.unpersist()


def retained_readings(spark: SparkSession, table: str) -> DataFrame:
    """The table as one row per recent reading and one per series and older hour."""
    stored = spark.read.schema(f"{RETAINED_SCHEMA}, run DATE, day DATE").parquet(table)
    hours = stored.where("kafka_offset IS NULL").groupBy(*HOUR).agg(
        F.first("kafka_partition").alias("kafka_partition"), F.first("kafka_offset").alias("kafka_offset"), F.sum("readings").alias("readings"),
        F.sum("value_sum").alias("value_sum"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    return stored.where("kafka_offset IS NOT NULL").select(*COLUMNS).unionByName(hours.select(*COLUMNS))
