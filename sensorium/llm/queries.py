"""The corpus operators applied to the tables of a folder, one function per query.

Each takes a session and a folder that holds ``documents.parquet`` and the like, reads
whole tables, and returns one row per document unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.decontaminate import find_benchmark_items
from sensorium.llm.language_id import predict_language
from sensorium.llm.line_dedup import remove_repeated_lines
from sensorium.llm.personal_data import KINDS, find_personal_data
from sensorium.llm.phrases import collocations
from sensorium.llm.piece_codec import encode_decode
from sensorium.llm.quality_model import score_quality
from sensorium.llm.quality_rules import judge_quality
from sensorium.llm.repeats import remove_repeated_strings
from sensorium.llm.simhash import near_duplicates
from sensorium.llm.token_counts import count_tokens
from sensorium.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Texts of more tokens do not fit the context that the corpus is prepared for.
TOKEN_LIMIT = 512
#: Documents of a lower score are predicted to be bad.
LEAST_QUALITY = 0.3


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the passages that an earlier document, or they themselves, held before."""
    return remove_repeated_lines(read_table(spark, tables, "documents"))


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they decode to."""
    coded = encode_decode(read_table(spark, tables, "documents"), tokenizer_path(PIECE_MODEL))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the context limit."""
    counts = count_tokens(read_table(spark, tables, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its group of near copies."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, most_bits=3)


def trusted_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of the documents that people have marked as good and free of insults."""
    return read_table(spark, tables, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of each document and whether it is worth keeping."""
    return judge_quality(read_table(spark, tables, "documents"), trusted_ids(spark, tables))


def leaked_items(spark: SparkSession, tables: str) -> DataFrame:
    """One row for each benchmark item that a document holds, word for word or reworded."""
    return find_benchmark_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Identifiers in each document: how many of each kind, a digest of the plain ones, and all spans as text."""
    found = find_personal_data(read_table(spark, tables, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is good, as learnt from the labels outside the held-out fifth."""
    labels = read_table(spark, tables, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(read_table(spark, tables, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, as learnt from the marked languages outside the held-out fifth."""
    docs = read_table(spark, tables, "documents")
    found = predict_language(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables, "documents"))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in the corpus before, and a digest of the rest."""
    found = remove_repeated_strings(read_table(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
