"""Arrow batches of documents, cut so that a task's memory stays bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A task hands its function at most this many rows, and about this many bytes of text.
ROWS_PER_PART = 1024
BYTES_PER_PART = 4 << 20


def parts(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with a bounded amount of text (one row at least)."""
    sizes = pc.binary_length(batch.column(batch.schema.get_field_index(text)))
    start = held = 0
    for i, size in enumerate(sizes.to_pylist()):
        if i > start and (i - start >= ROWS_PER_PART or held + (size or 0) > BYTES_PER_PART):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              prepare: Callable[[], Callable[[list], dict[str, Any]]]) -> DataFrame:
    """One result row per document: its id as ``doc_id``, then the columns of ``schema``.

    ``prepare`` runs once per task and returns the function that turns a list of
    texts (null texts are None) into equally long columns, named and ordered as in ``schema``.
    Only the two named columns are read, so other columns can have any name.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for part in parts(batch, "text"):
                columns = work(part.column(1).to_pylist())
                arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["doc_id", *columns])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {id_type}, {schema}")


def text_test(text: Column, prepare: Callable[[], Callable[[list], list[bool]]]) -> Column:
    """A condition on a text column, for filters that keep every other column as it is.

    ``prepare`` runs once per task and returns the function that tests a list of texts.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        test = prepare()
        for texts in batches:
            rows = pa.RecordBatch.from_arrays([texts], ["text"])
            yield pa.array([x for part in parts(rows, "text") for x in test(part.column(0).to_pylist())], pa.bool_())

    return F.arrow_udf(run, "boolean")(text.cast("string"))
