"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint has a bit set if over half of the hashes of the document's word shingles have
it set. Candidates come from a fuzzy hash: a fingerprint is cut into three segments. If two
fingerprints differ in at most three bits, then either one segment is the same and another differs
in at most one bit, or all three differ in one bit each. Segments within one bit meet in the Golay
code (see :mod:`sensorium.llm.golay`), so an equality join on keys of 33 bits and more finds every
link, and the bit distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.batches import map_texts
from sensorium.llm.components import connected_components
from sensorium.llm.golay import codeword, near_codewords
from sensorium.sources.stores import written

#: First bit and width of the segments of a fingerprint; Golay codewords have 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The pigeonhole argument above holds up to this distance.
MOST_BITS = 3
SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text, as a signed number; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    Repeated shingles count each time. A text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    span = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - span + 1], ends[span - 1:]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[part].tolist(), ends[part].tolist(), strict=True)], dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view(np.int64)[0])


def segment_keys(prints: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``prints``, join key) that any two fingerprints within three bits share.

    Where segments may differ in a bit, one side of the join takes the codeword of its segment and
    the other (``probe``) all near codewords. For three such segments the sides share the work.
    """
    segments = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)
                for at, width in SEGMENTS]
    every = np.arange(len(prints))
    own, near = [(every, codeword(s)) for s in segments], [near_codewords(s) for s in segments]
    found = []
    for kind, (same, close) in enumerate(permutations(range(len(SEGMENTS)), 2)):
        at, words = (near if probe else own)[close]
        found.append((at, kind << 36 | segments[same][at] << 12 | words))
    first, second, third = (near[0], own[1], own[2]) if probe else (own[0], near[1], near[2])
    at, words = _paired(_paired(first, second), third)
    found.append((at, len(found) << 36 | words))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _paired(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every codeword of ``left`` followed by every one of ``right`` at the same position; both ascend by position."""
    (at, words), (places, others) = left, right
    starts, ends = np.searchsorted(places, at), np.searchsorted(places, at, side="right")
    row = np.repeat(np.arange(len(at)), ends - starts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(ends - starts) - (ends - starts), ends - starts)
    return at[row], words[row] << 12 | others[starts[row] + nth]


def _keyed(prints: DataFrame, probe: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            at, keys = segment_keys(values, probe)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[at])], ["key", "print"])
    return prints.select("print").mapInArrow(run, "key bigint, print bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits, and
    ``component_id`` is the smallest id that links reach. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Documents with equal fingerprints are one
    node, so copies make no pairs. Repeated rows keep one result row each; a null id stays null
    and gives its name to no component that has another. Other columns are not read. All joins are
    merge joins, so that nothing that grows with the documents is gathered in the driver for a broadcast.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"links of more than {MOST_BITS} bits are not supported")

    def prepare():
        return lambda texts: {"print": [fingerprint(t, shingle_words) for t in texts]}

    prints = written(map_texts(docs, id_col, text_col, "print bigint", prepare), "fingerprints")
    nodes = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "nodes")
    left, right = _keyed(nodes, probe=False), _keyed(nodes, probe=True).withColumnRenamed("print", "other")
    near = (F.col("print") < F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= most_bits)
    links = left.join(right.hint("merge"), (left["key"] == right["key"]) & near).select(F.col("print").alias("a"), F.col("other").alias("b"))
    roots = connected_components(links)
    named = nodes.join(roots.hint("merge"), F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    least = written(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    groups = named.select("print", "root").join(least.hint("merge"), "root").select(F.col("print").alias("_print"), "component_id")
    return prints.join(groups.hint("merge"), F.col("print") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose id names its group in :func:`near_duplicates`.

    Rows that share an id, or have none, are one document and stay or go together.
    """
    groups = near_duplicates(docs, shingle_words, most_bits, id_col, text_col)
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    gone = groups.groupBy(F.col("doc_id").alias("_gone")).agg(F.max(first).alias("_first")).where("not _first")
    return docs.join(gone.select("_gone").hint("merge"), docs[id_col].eqNullSafe(F.col("_gone")), "left_anti")
