"""The Merkle manifest against a tree built plainly."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sensorium.llm import merkle
from sensorium.llm.merkle import digest_of, fold, merkle_manifest

SCHEMA = "doc_id BIGINT, source STRING, text STRING, leaf STRING, root STRING"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root of some nodes, and for each of them its siblings from level to level, as one text."""
    proofs, own = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = at // 16 * 16
            proofs[i] += "".join(nodes[run:at]) + "".join(nodes[at + 1:run + 16])
            own[i] = at // 16
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows):
    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[source] = own, *plain_tree([leaf(r) for r in own])
    root, tops = plain_tree([subroot for _, subroot, _ in trees.values()])
    return sorted((str(r[0]), leaf(r), subroot, root, proof + top) for (own, subroot, proofs), top in zip(trees.values(), tops, strict=True)
                  for r, proof in zip(own, proofs, strict=True))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1}, {"one": 300, "é": 16, "": 257, **{f"s{i}": 1 + i % 3 for i in range(20)}}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 + k, source, f"text {i}" if i % 5 else None) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[0], (rows[0][0], rows[0][1], "same id, other text"), (None, "a", "")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = merkle_manifest(docs, ["doc_id", "source", "text"])
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), "").alias("siblings")
    got = found.select("doc_id", "leaf", "subroot", "root", siblings, fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((str(r.doc_id), *r[1:5]) for r in got) == plain_manifest(rows)


def test_rounds_with_incomplete_last_subtrees(spark, monkeypatch):
    """With a fan-out of 2 and small blocks, 45 rows take several rounds."""
    monkeypatch.setattr(merkle, "FANOUT", 2)
    monkeypatch.setattr(merkle, "BLOCK", 4)
    docs = spark.range(45).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    got = merkle_manifest(docs, ["doc_id"]).select("leaf", "root", fold(F.col("leaf"), F.col("proof")).alias("folded"), F.size("proof").alias("n")).collect()
    nodes = [sha(f"{len(str(i))}:{i}") for i in range(45)]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    assert {(r.root, r.folded, r.n) for r in got} == {(nodes[0], nodes[0], 6)} and len(got) == 45


def test_changed_rows_do_not_verify_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(i, "s", f"Text {i}", "x", "y") for i in range(40)], SCHEMA)
    docs = docs.withColumn("copy", digest_of(F.col("doc_id"), F.lower("text")))
    found = merkle_manifest(docs, ["doc_id", "text"], carry=["copy"])
    assert found.where(fold(F.col("copy"), F.col("proof")) == F.col("root")).count() == 0
    assert merkle_manifest(docs.limit(0), ["doc_id", "text"]).count() == 0
