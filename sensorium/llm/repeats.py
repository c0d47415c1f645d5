"""Remove every byte that lies in a string of 100 bytes which the corpus has before.

The work follows the bucket-pointer refinement of suffix arrays. Positions start in buckets of
their first 8 bytes. A bucket is refined by the bucket identifiers that its positions have a step
later, which doubles the bytes they agree in, and the refined identifiers serve the next step.
Identifiers are computed from the bytes alone, so they mean the same in every task.

To order all positions of a corpus would move many times its size. Strings of 100 bytes that are
equal also agree on where in them the least identifier stands, their anchor. Strings with one
anchor overlap, so they form one unit, and only units are sorted across tasks: by the identifier
of what their strings share first, then by those at later offsets. A unit that occurred before is
a repeat as a whole. Units that share a bucket and differ are cut into smaller ones, down to
single strings, and sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.batches import parts
from sensorium.sources.stores import written

#: Bytes of a string that counts as repeated.
SIZE = 100
#: Bytes that a full identifier stands for, and how many of them a string holds.
DEPTH = 32
STARTS = SIZE - DEPTH + 1
#: Strings that units have at most, from round to round.
UNITS = (STARTS, 8, 1)
#: Strings are looked at in blocks of so many; their positions then fit into the low bits of an identifier.
BLOCK, LOW = 1 << 17, np.uint64((1 << 18) - 1)


def refine(ids: np.ndarray, step: int) -> np.ndarray:
    """Identifiers of twice the depth, from those of each position and of ``step`` bytes later."""
    found = ids[:-step] * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(29)
    found += ids[step:]
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(32)
    return found


def identifiers(data: np.ndarray) -> np.ndarray:
    """The identifier of the ``DEPTH`` bytes from each position on."""
    ids = data.astype(np.uint64)
    for step in (1, 2, 4):  # up to 8 bytes fit in as they are
        ids = ids[:-step] | ids[step:] << np.uint64(8 * step)
    for step in (8, 16):
        ids = refine(ids, step)
    return ids


def keys(ids: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """128 bits for the ``sizes`` bytes from ``at`` on, from the identifiers at the offsets that cover them."""
    found = [sizes.astype(np.uint64), ~sizes.astype(np.uint64)]
    for offset in range(0, int(sizes.max(initial=0)), DEPTH):
        later = ids[at + np.minimum(offset, sizes - DEPTH)]
        for i, factor in enumerate((0x94D049BB133111EB, 0xD6E8FEB86659FD93)):
            found[i] = (found[i] ^ later) * np.uint64(factor)
            found[i] ^= found[i] >> np.uint64(31 + i)
    return found


def anchors(ids: np.ndarray) -> np.ndarray:
    """For each string, where the least identifier in it stands; the first one of equals."""
    least = ids & ~LOW | np.arange(len(ids), dtype=np.uint64)
    width = 1
    while width < STARTS:
        step = min(width, STARTS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & LOW).astype(np.int64)


def units(data: np.ndarray, asked: np.ndarray, most: int) -> np.ndarray:
    """Units of up to ``most`` strings as rows: their bucket, two keys, first byte and end.

    ``asked`` marks where strings start. Units are cut at fixed distances from their anchor, so
    equal strings lie at the same place of their units. The bucket stands for the bytes that all
    strings of a unit share.
    """
    found = [np.empty((5, 0), dtype=np.uint64)]
    for start in range(0, len(data) - SIZE + 1, BLOCK):
        block = asked[start:start + BLOCK]
        if not block.any():
            continue
        ids = identifiers(data[start:start + BLOCK + SIZE - 1])
        anchor = anchors(ids)
        cut = (anchor - np.arange(len(anchor))) // most
        unit = np.where(block[:len(anchor)], anchor * STARTS + cut, -1)
        first = np.flatnonzero(np.diff(unit, prepend=-2))
        last = np.append(first[1:], len(unit)) - 1
        first, last = first[unit[first] >= 0], last[unit[first] >= 0]
        shared = anchor[first] - cut[first] * most
        bucket = keys(ids, shared, np.full(len(first), SIZE + 1 - most))[0]
        found.append(np.stack([bucket, *keys(ids, first, last - first + SIZE),
                               (first + start).astype(np.uint64), (last + start + SIZE).astype(np.uint64)]))
    return np.concatenate(found, axis=1)


def marked(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in one of the ranges."""
    edges = np.bincount(starts, minlength=length + 1)[:length + 1] - np.bincount(ends, minlength=length + 1)[:length + 1]
    return np.cumsum(edges[:length]) > 0


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges without overlaps that cover the same positions."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
    return starts[first], ends[np.append(first[1:], True)[:len(starts)]]


COLUMNS = ["bucket", "key", "key2", "repeat", "id", "copy", "start", "end"]


def _places(docs: DataFrame, most: int) -> DataFrame:
    """Units of up to ``most`` strings of all documents, or only of the ``ranges`` that they come with.

    Of equal ones in a batch only the first goes on; the others are repeats already, and come
    out as merged ranges with ``repeat`` set.
    """
    asked = "ranges" in docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in parts(batch, "text")):
            table = pa.table(rows.columns, rows.schema.names)
            table = table.take(pc.sort_indices(table.select(["id", "copy"]), [("id", "ascending"), ("copy", "ascending")], null_placement="at_start"))
            names = list(zip(table["id"].to_pylist(), table["copy"].to_pylist(), strict=True))
            table = table.filter(pa.array([i == 0 or names[i - 1] != name for i, name in enumerate(names)], pa.bool_()))
            texts = table["text"].to_pylist()
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            begins = ends - [len(t) for t in texts]
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            if asked:
                ranges = [(a + r["start"], a + r["end"] - SIZE + 1) for a, own in zip(begins.tolist(), table["ranges"].to_pylist(), strict=True) for r in own]
                starts, stops = np.array(ranges, dtype=np.int64).reshape(-1, 2).T
            else:
                starts, stops = begins, np.maximum(begins, ends - SIZE + 1)
            found = units(data, marked(len(data), starts, stops), most)
            order = np.lexsort(found[[3, 2, 1]])
            found = found[:, order]
            first = np.append(True, (found[1:3, 1:] != found[1:3, :-1]).any(axis=0))[:len(order)]
            starts, stops = merged(*found[3:, ~first].astype(np.int64))
            doc_of = np.searchsorted(begins, starts, "right") - 1
            while len(starts) and (stops > ends[doc_of]).any():  # ranges that merged over the border of two texts
                over = stops > ends[doc_of]
                starts, stops = np.append(starts, ends[doc_of][over]), np.append(np.minimum(stops, ends[doc_of]), stops[over])
                doc_of = np.searchsorted(begins, starts, "right") - 1
            new, at = found[:, first], found[3, first].astype(np.int64)
            # Ranges need a bucket only to be dealt out evenly.
            none = np.zeros(len(starts), dtype=np.int64)
            doc = np.append(np.searchsorted(begins, at, "right") - 1, doc_of)
            columns = [np.append(new[0].view(np.int64), starts * 0x9E3779B1), np.append(new[1].view(np.int64), none),
                       np.append(new[2].view(np.int64), none), np.append(np.zeros(len(at), bool), np.ones(len(starts), bool))]
            spans = [np.append(at, starts) - begins[doc], np.append(new[4].astype(np.int64), stops) - begins[doc]]
            out = pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), *(table[c].combine_chunks().take(pa.array(doc)) for c in ("id", "copy")),
                 *(pa.array(s.astype(np.int32)) for s in spans)], COLUMNS)
            for start in range(0, len(out), 1 << 16):
                yield out.slice(start, 1 << 16)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(find, f"bucket bigint, key bigint, key2 bigint, repeat boolean, id {id_type}, copy int, start int, end int")


def _judged(places: DataFrame) -> DataFrame:
    """Sort the places of each bucket by their keys: all but the first of a key are repeats.

    ``mixed`` marks the first ones in buckets that hold different keys.
    """
    same = Window.partitionBy("bucket", "key", "key2", "repeat").orderBy("id", "copy", "start")
    bucket = Window.partitionBy("bucket")
    judged = places.repartition("bucket").select(
        "id", "copy", "start", "end", (F.col("repeat") | (F.rank().over(same) > 1)).alias("repeat"),
        (F.min("key").over(bucket) < F.max("key").over(bucket)).alias("mixed"))
    return judged.where("repeat or mixed")


def _ranges(places: DataFrame) -> DataFrame:
    ranges = places.groupBy("id", "copy").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return ranges.withColumnsRenamed({"id": "_id", "copy": "_copy"})


def _same() -> Column:
    return F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, removed array<struct<start, end>>, kept binary`` for every document.

    ``removed`` lists the runs of bytes covered by strings of 100 bytes that start earlier too: in a
    document with a smaller id, or further to the front in the same one. ``kept`` is what is left; it
    is bytes, since a run can end within a character. Null and empty texts, and those under 100 bytes,
    lose nothing. A null id comes first, and texts that share an id are told apart by a hash. Rows
    equal in id and text are one document and get the same result. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("copy", F.hash("text"))
    found = written(_judged(_places(texts, UNITS[0])), "repeated-units")
    spans = found.where("repeat")
    for most in UNITS[1:]:
        unclear = texts.join(_ranges(found.where("not repeat")), _same()).select("id", "copy", "text", "ranges")
        found = _judged(_places(unclear, most))
        spans = spans.union(found.where("repeat"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in parts(batch, "text")):
            removed, kept = [], []
            for data, ranges in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist(), strict=True):
                found = np.array([(r["start"], r["end"]) for r in ranges or []], dtype=np.int64).reshape(-1, 2)
                starts, ends = (x.tolist() for x in merged(*found.T))
                removed.append([{"start": a, "end": b} for a, b in zip(starts, ends, strict=True)])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True)))
            sizes = pc.binary_length(rows.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), sizes, pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.join(_ranges(spans), _same(), "left").select("id", "text", "ranges").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
