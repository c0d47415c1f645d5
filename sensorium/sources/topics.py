"""Topic sources and sinks: Kafka when brokers are given, files otherwise.

A topic record has the Kafka source's shape, renamed for the tables:
``kafka_partition, kafka_offset, kafka_ts, topic, msg_key, value``. With
``servers`` the stream reads Kafka (the ``spark-sql-kafka`` package must be
on the classpath). Without, it reads an archive of the topic: a folder of
Parquet files with the same columns, for replays and backfills.

Published messages are unkeyed JSON text. On Kafka delivery is at least
once; in a folder each micro-batch writes its own ``batch=<id>`` part and
overwrites it on a retry, so a replayed batch leaves no extra messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.sources.tables import MESSAGE_SCHEMA


def topic_stream(spark: SparkSession, topic: str = "sensor", servers: str | None = None,
                 archive: str | None = None, starting_offsets: str = "latest",
                 max_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw records from Kafka, or from a topic archive: a Parquet folder or file.

    A job that starts on Kafka for the first time begins with new records; give
    ``starting_offsets="earliest"`` to work through what the topic still holds.
    """
    if servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
        return raw.select(F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("kafka_ts"), "topic",
                          F.col("key").alias("msg_key"), "value")
    if not archive:
        raise ValueError("give Kafka servers or a topic archive")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    # File streams watch folders; as a pattern, the path can also name a single file.
    path = archive.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def publish(messages: DataFrame, topic: str, servers: str | None = None,
            folder: str | None = None, batch_id: int | str | None = None,
            message: str = "message") -> None:
    """Publish a DataFrame's ``message`` column as unkeyed text messages on ``topic``."""
    out = messages.select(F.lit(topic).alias("topic"),
                          F.lit(None).cast("binary").alias("msg_key"),
                          F.col(message).alias("message"))
    if servers:
        (out.select(F.col("msg_key").alias("key"), F.col("message").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if not folder:
        raise ValueError("give Kafka servers or a topic folder")
    target = f"{folder.rstrip('/')}/{topic}"
    if batch_id is None:
        out.write.mode("append").parquet(target)
    else:
        out.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def read_published(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Read back the messages published on ``topic`` in a topic folder."""
    path = f"{folder.rstrip('/')}/{topic}"
    df = spark.read.schema("topic STRING, msg_key BINARY, message STRING").option(
        "recursiveFileLookup", "true").parquet(path)
    return df.select("topic", "msg_key", "message")
