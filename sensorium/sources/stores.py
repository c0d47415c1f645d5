"""Result stores: intermediate tables, tables that take merges, and a document index.

Where a table format with ``MERGE INTO`` (Delta Lake, Apache Iceberg) is installed, it is the
better home for merged tables. Plain Parquet tables are partitioned by day here, and a merge
rewrites only the days that its batch touches.

Documents are written with a deterministic id per document, so a retried
write to a store that upserts by id (an Elasticsearch index with
``es.mapping.id``) leaves no extra documents; offline, the index is a folder
of JSON documents that a write replaces whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorium.session import work_path

#: Timestamps in documents keep their microseconds.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Has Spark remove a query's shuffle files when it ends, not when the JVM happens to collect garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that :func:`written` made in this process, by the table read from them.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, purpose: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The result no longer depends on how it was computed, so a lost executor costs no
    recomputation, and several readers share one computation. The shuffle files behind it are
    removed, and so are the files of ``instead_of``, an earlier result of this function that
    nothing reads any more.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, purpose)
    cleanup = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    if instead_of is not None and instead_of in _made:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop(instead_of))
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    table = spark.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by ``df``, which may be computed from it."""
    new = written(df, "replacement")
    new.write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """The values of ``column``, by which ``table`` is partitioned first, from the names of its folders."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    folders = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    names = [f.getPath().getName() for f in folders if f.isDirectory()]
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]


def merge_days(batch: DataFrame, table: str, key: Sequence[str], time: str) -> None:
    """Insert rows with new keys into ``table`` and replace rows with existing keys.

    The table has a partition for each UTC day of ``time``, which a key never changes. Only the
    days in the batch are read and rewritten. ``batch`` must hold one row per key. Merging it
    twice gives the same table.
    """
    spark = batch.sparkSession
    new = batch.withColumn("day", F.to_date(time))
    if path_exists(spark, table):
        days = [row["day"] for row in new.select("day").distinct().collect()]
        old = spark.read.parquet(table).where(F.col("day").isin(days))
        new = new.unionByName(old.join(new.select(*key), list(key), "left_anti").select(*new.columns))
    # A table can't be overwritten while it is read, so the days are put together elsewhere first.
    (written(new, "merge").write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(table))


def with_document_ids(df: DataFrame, name: str = "doc_id") -> DataFrame:
    """Add a deterministic id: a digest of the row plus its rank among equal rows.

    Equal rows are separate documents (an alert repeated by a repeated
    settings row is two documents), so each copy gets its own ordinal.
    """
    cols = list(df.columns)
    digest = F.sha2(F.to_json(F.struct(*cols)), 256)
    w = Window.partitionBy(digest).orderBy(F.lit(1))
    return (df.withColumn("_digest", digest)
            .withColumn(name, F.concat_ws("-", "_digest", F.row_number().over(w).cast("string")))
            .drop("_digest"))


def write_documents(df: DataFrame, index: str, fmt: str = "json",
                    options: Mapping[str, str] | None = None, id_column: str = "doc_id") -> None:
    """Index every row as one document with a deterministic id.

    ``fmt`` ``json`` writes a folder of JSON documents replaced whole on
    every write. Any other format is a store connector, written in append
    mode with the id as the document id (``es.mapping.id`` for
    Elasticsearch), so a retry overwrites rather than duplicates.
    """
    docs = with_document_ids(df, id_column)
    if fmt == "json":
        docs.write.mode("overwrite").option("timestampFormat", TIMESTAMPS).json(index)
        return
    opts = {"es.mapping.id": id_column, **dict(options or {})}
    docs.write.format(fmt).options(**opts).mode("append").save(index)


def read_documents(spark: SparkSession, index: str, schema: StructType, fmt: str = "json",
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Read an index back as rows of ``schema``."""
    reader = spark.read.schema(schema) if fmt == "json" else spark.read.format(fmt)
    df = (reader.json(index) if fmt == "json"
          else reader.options(**dict(options or {})).load(index))
    return df.select(*schema.fieldNames())
