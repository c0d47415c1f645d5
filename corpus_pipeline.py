"""Prepare the documents of a table folder for training, stage by stage.

Each stage works on everything its predecessor kept and is written out before the next one
reads it, so a failure costs one stage; the files of a stage are removed once the next one is
written. The last stage gives token ids.

Null texts count as empty, and the first stage drops both. Rows repeated with their id are one
document to every stage, and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.decontaminate import drop_contaminated
from sensorium.llm.line_dedup import shorten_documents
from sensorium.llm.piece_codec import encode_decode
from sensorium.llm.quality_rules import keep_good
from sensorium.llm.queries import PIECE_MODEL, tokenizer_path, trusted_ids
from sensorium.llm.simhash import keep_one_of_each
from sensorium.sources.stores import written
from sensorium.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or read like boilerplate."""
    return keep_good(docs, trusted_ids(spark, tables))


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has; a document can end up empty."""
    return shorten_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_of_each(docs, shingle_words=3, most_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode each document: ``doc_id``, its token ``ids``, and the text they ``decoded`` to."""
    return encode_decode(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns what the last one gives."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"), instead_of=docs)
    return STAGES[-1][1](spark, docs, tables)
