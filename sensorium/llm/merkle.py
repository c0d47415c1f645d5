"""Merkle manifest of a table: a digest for every row, and a proof that the row belongs to the table.

Rows are leaves. Each group of rows, such as a source, is a tree of its own in the order of its
ids, and the roots of all groups are the leaves of one more tree. Blocks of 256 leaves hash their
own subtrees. Then they exchange roots as in a butterfly network: in each round a block meets
those whose number differs from its own in one digit only, hashes the common ancestor for itself
and keeps its siblings. After the last round every block has its upper proof, and nothing has to
be handed down the tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.sources.stores import written

FANOUT = 16
#: Leaves of a block: two levels of its tree.
BLOCK = FANOUT ** 2
#: Digests left and right of a node among the children of its parent, from the leaf upwards.
PROOF = "array<struct<before:string,after:string>>"


def digest_of(*values: Column) -> Column:
    """Digest of a row: each value with its length in front, so that no two rows give the same text."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parents(nodes: str) -> Column:
    """Digests of every ``FANOUT`` consecutive nodes of a block; the last run can be shorter."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda run: F.sha2(_joined(F.slice(nodes, run * FANOUT + 1, FANOUT)), 256))


def _siblings(nodes: str, at: Column) -> Column:
    """What lies left and right of node ``at`` in its run."""
    own = at % FANOUT
    return F.struct(_joined(F.slice(nodes, at - own + 1, own)).alias("before"),
                    _joined(F.slice(nodes, at + 2, FANOUT - 1 - own)).alias("after"))


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``_at``, the place of a row in its tree from 0, and ``_width``, the number of rows there.

    Rows are sorted by range, so a tree of any size is spread over many tasks; what is added up
    over tasks is one number for each tree and task.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = written(ranged.withColumn("_row", F.monotonically_increasing_id()), "ranged-rows")
    ranged = ranged.withColumn("_part", F.shiftright("_row", 33))  # these ids have the task above bit 33
    parts = ranged.groupBy(F.col(tree).alias("_of"), F.col("_part").alias("_in")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_of")
    before = F.sum("_rows").over(whole.orderBy("_in")) - F.col("_rows")
    shifts = parts.select("_of", "_in", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("_width"))
    return ranged.join(shifts, F.col(tree).eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_in"))).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("_at"), "_width")


def exchange(blocks: DataFrame, tree: str) -> DataFrame:
    """Let the blocks of each tree find their root together: adds ``_root`` and ``_upper``, the proof up to it.

    ``blocks`` has ``_block``, the block's number in its tree, ``_blocks``, how many there are, and
    its ``_digest``. In the round of ``span``, a block stands for the subtree of ``span`` blocks that
    it lies in, and meets one block of each neighbouring subtree.
    """
    most = blocks.agg(F.max("_blocks")).first()[0] or 0
    blocks = blocks.withColumn("_upper", F.array().cast(PROOF))
    span = 1
    while span < most:
        own = F.expr(f"_block % {span}")
        blocks = blocks.withColumn("_node", F.expr(f"_block div {span}"))
        # The last subtree can have fewer blocks than others; they also answer in place of the missing ones.
        members = F.least(F.lit(span).cast("bigint"), F.col("_blocks") - F.col("_node") * span)
        sent = blocks.withColumn("_as", F.explode(F.sequence(own, F.lit(span - 1).cast("bigint"), members)))
        group = Window.partitionBy(tree, F.expr(f"_node div {FANOUT}"), "_as")
        met = sent.withColumn("_met", F.array_sort(F.collect_list(F.struct("_node", "_digest")).over(group)))

        def beside(test) -> Column:
            return _joined(F.transform(F.filter("_met", test), lambda n: n["_digest"]))

        level = F.struct(beside(lambda n: n["_node"] < F.col("_node")).alias("before"),
                         beside(lambda n: n["_node"] > F.col("_node")).alias("after"))
        met = met.where(F.col("_as") == own).withColumn("_level", F.when(F.col("_blocks") > span, F.array(level)))
        blocks = met.select(
            *[c for c in blocks.columns if c not in ("_digest", "_upper", "_node")],
            F.when(F.col("_level").isNull(), F.col("_digest")).otherwise(fold(F.col("_digest"), F.col("_level"))).alias("_digest"),
            F.concat("_upper", F.coalesce("_level", F.array().cast(PROOF))).alias("_upper"))
        span *= FANOUT
    return blocks.withColumnRenamed("_digest", "_root")


def merkle_manifest(docs: DataFrame, fields: Sequence[str], group_col: str = "source", id_col: str = "doc_id",
                    carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` for every row of ``docs``, and the columns named in ``carry``.

    A leaf is the digest of the row's ``fields``. ``subroot`` is the root of the row's group and
    ``root`` that of the table; :func:`fold` leads from a leaf along its ``proof`` to the root. Groups
    come in order of their value, rows in order of their id, null first; repeated ids follow their
    digests. A group or table of one row has no siblings and no level of its own. Null fields count
    as such, an empty table gives no rows, and other columns are not read.
    """
    leaves = written(docs.select(
        F.col(group_col).alias("_tree"), F.col(id_col).alias("doc_id"),
        digest_of(*[F.col(f) for f in fields]).alias("leaf"), *carry), "leaves")
    kept = ["doc_id", "leaf", *carry]
    blocks = numbered(leaves, "_tree", ["doc_id", "leaf"]).groupBy("_tree", F.expr(f"_at div {BLOCK}").alias("_block")).agg(
        F.first("_width").alias("_width"), F.array_sort(F.collect_list(F.struct("_at", *kept))).alias("_leaves"))
    blocks = written(blocks, "leaf-blocks").withColumn("_nodes", F.col("_leaves.leaf"))
    blocks = blocks.withColumn("_above", _parents("_nodes"))

    width = F.col("_width")
    top = F.when(width == 1, F.get("_nodes", F.lit(0))).when(width <= FANOUT, F.get("_above", F.lit(0)))
    roots = blocks.select("_tree", "_block", F.expr(f"(_width - 1) div {BLOCK} + 1").alias("_blocks"),
                          top.otherwise(F.sha2(_joined(F.col("_above")), 256)).alias("_digest"))
    uppers = written(exchange(roots, "_tree"), "upper-proofs")
    groups = uppers.where("_block = 0").select(F.lit(0).alias("_all"), "_tree", F.col("_root").alias("_digest"))
    groups = numbered(groups, "_all", ["_tree"]).withColumnsRenamed({"_at": "_block", "_width": "_blocks"})
    tables = exchange(groups, "_all").select(
        F.col("_tree").alias("_of"), F.col("_root").alias("root"), F.col("_upper").alias("_last"))
    paths = uppers.join(tables, F.col("_tree").eqNullSafe(F.col("_of"))).select(
        F.col("_tree").alias("_in"), F.col("_block").alias("_number"), F.col("_root").alias("subroot"), "root",
        F.concat("_upper", "_last").alias("_upper"))

    def proved(leaf: Column, at: Column) -> Column:
        lower = F.array(F.when(width > 1, _siblings("_nodes", at)),
                        F.when(width > FANOUT, _siblings("_above", F.floor(at / FANOUT).cast("int"))))
        return F.struct(*[leaf[c].alias(c) for c in kept], F.concat(F.array_compact(lower), F.col("_upper")).alias("proof"))

    found = blocks.join(paths, F.col("_tree").eqNullSafe(F.col("_in")) & (F.col("_block") == F.col("_number")))
    rows = found.select("subroot", "root", F.inline(F.transform("_leaves", proved)))
    return rows.select("doc_id", "leaf", "subroot", "root", "proof", *carry)
