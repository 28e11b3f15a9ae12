"""A Merkle manifest of a table: one digest that vouches for every row, and proofs for single rows.

Every row is a leaf.  The leaves of a group form a tree in the order of their keys, and the roots
of the groups form the tree above.  A node's digest is the hash of its one or two children's.

Nodes are kept in an append log in postorder: a node follows its last leaf as soon as it is
complete.  Builders take aligned runs of leaves, each the leaf row of a whole subtree, and write
its nodes in that order; the next builders go on from their roots.  Where a node lies in the log
follows from its level, its index and the number of leaves alone, so the siblings on the way from
a leaf to the root are read by position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.ordering import with_places
from logweave.session import work_path

#: A builder takes two to this power of nodes.
BUILDER_BITS = 12
LOG = "tree string, level int, index long, size long, position long, digest string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: Sequence[str]) -> Column:
    """Hash of a row's values, each with its length in bytes before it; a null is a dash."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def position(level: int, index: int, size: int) -> int:
    """Place in the log of node ``index`` of ``level`` in a tree of ``size`` leaves.

    Leaf n stands behind n leaves and the n - popcount(n) nodes that these complete; a node stands
    ``level`` places behind its last leaf.
    """
    last = min((index + 1) << level, size) - 1
    return 2 * last - last.bit_count() + level


def position_column(level: Column, index: Column, size: Column) -> Column:
    """:func:`position` as a column; ``index`` may lie beyond the level's last node, which gives null."""
    width = F.call_function("shiftleft", F.lit(1).cast("long"), level)
    last = F.least((index + 1) * width, size) - 1
    return F.when(index * width < size, 2 * last - F.bit_count(last) + level)


def tree_height(size: Column) -> Column:
    """Levels above the leaves: how often a row of ``size`` nodes halves until one is left."""
    return F.when(size <= 1, 0).otherwise(F.length(F.bin(size - 1))).cast("int")


def build_subtree(leaves: list[str], levels: int) -> Iterator[tuple[int, int, str]]:
    """Level, index and digest of the nodes over ``leaves``, each as soon as it is complete."""
    waiting = {}
    for place, node in enumerate(leaves):
        level, index, last = 0, place, place == len(leaves) - 1
        yield level, index, node
        while level < levels and (index & 1 or last):
            node = digest(waiting[level], node) if index & 1 else digest(node)
            level, index = level + 1, index >> 1
            yield level, index, node
        waiting[level] = node


def _builders(base: int, bits: int):
    """Task function: nodes of level ``base``, sorted by tree and index, in; the nodes above them out."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def grown(tree: str, block: int, size: int, nodes: list[str]) -> pa.RecordBatch:
            width = -(-size >> base)  # nodes of this level in the whole tree
            levels = bits if width > 1 << bits else (width - 1).bit_length()
            rows = [(base + up, (block << bits >> up) + at, node) for up, at, node in build_subtree(nodes, levels) if up or not base]
            place = [position(level, at, size) for level, at, _ in rows]
            columns = [[tree] * len(rows), [r[0] for r in rows], [r[1] for r in rows], [size] * len(rows), place, [r[2] for r in rows]]
            types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["tree", "level", "index", "size", "position", "digest"])

        run, nodes = None, []
        for batch in batches:
            for tree, index, size, node in zip(*(batch.column(c).to_pylist() for c in ("tree", "index", "size", "digest")), strict=True):
                if run != (tree, index >> bits, size):
                    if run:
                        yield grown(*run, nodes)
                    run, nodes = (tree, index >> bits, size), []
                nodes.append(node)
        if run:
            yield grown(*run, nodes)

    return build


def append_log(leaves: DataFrame, bits: int = BUILDER_BITS) -> DataFrame:
    """The stored log of all trees over ``leaves`` (``tree, place, size, digest``)."""
    spark, path, base = leaves.sparkSession, work_path(leaves.sparkSession, "manifest", uuid4().hex), 0
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("tree", F.col("place").alias("index"), "size", "digest")
    while True:
        run = F.shiftright("index", bits)
        (nodes.repartition("tree", run).sortWithinPartitions("tree", "index")
         .mapInArrow(_builders(base, bits), LOG).write.mode("append").parquet(path))
        log, base = spark.read.schema(LOG).parquet(path), base + bits
        if most <= 1 << base:
            return log
        nodes = log.where((F.col("level") == base) & (tree_height(F.col("size")) > base)).select("tree", "index", "size", "digest")


def _siblings(starts: DataFrame, log: DataFrame, first: int) -> DataFrame:
    """For each of ``starts`` (``tree, start, size``, extra columns kept): the siblings above node ``start`` of level ``first``.

    Adds ``position`` and ``digest``; a start without siblings gives no rows.
    """
    height = tree_height(F.col("size"))
    steps = starts.where(height > first).withColumn("level", F.explode(F.sequence(F.lit(first), height - 1)))
    index = F.call_function("shiftright", "start", F.col("level") - first).bitwiseXOR(F.lit(1).cast("long"))
    steps = steps.withColumn("position", position_column(F.col("level"), index, F.col("size"))).where("position IS NOT NULL")
    return steps.drop("level").join(log.select("tree", "position", "digest"), ["tree", "position"])


def fold(node: str, place: int, size: int, known: dict[int, str]) -> tuple[str, list[str]]:
    """The root that a leaf's digest leads to, and the siblings on the way; ``known`` holds digests by position."""
    siblings, level = [], 0
    while size > 1 << level:
        index = place >> level
        if index & 1 or index + 1 << level < size:
            other = known[position(level, index ^ 1, size)]
            siblings.append(other)
            node = digest(other, node) if index & 1 else digest(node, other)
        else:
            node = digest(node)
        level += 1
    return node, siblings


def verify_rows(rows: DataFrame, recorded: Sequence[str], delivered: Sequence[str], key: str = "doc_id", group: str = "lang",
                bits: int = BUILDER_BITS) -> DataFrame:
    """Record all rows in a manifest, then prove each row's delivered values against its root.

    ``recorded`` names the columns that the manifest is built from, ``delivered`` those, in the
    same order, that hold the values to prove.  Returns ``key, leaf, subroot, root, proof_sha256,
    folded_root, verified``: the row's and its group's digest, the manifest's root, the hash of the
    siblings from the leaf up, the root that the delivered values lead to, and whether it is the
    manifest's.

    Keys ascend within a group, nulls first; rows that share a key go by digest, and equal rows
    are leaves of their own.  A null group comes first.  An empty table gives no rows.
    """
    changed = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(recorded, delivered, strict=True) if a != b]
    same = F.lit(True)
    for equal in changed:
        same = same & equal
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("k"),
                         row_digest(recorded).alias("digest"), F.when(~same, row_digest(delivered)).alias("changed"))
    leaves = with_places(leaves, "tree", "k", "digest")
    log = append_log(leaves, bits)
    tops = log.where(F.col("level") == tree_height(F.col("size"))).select(F.lit("").alias("all"), F.col("tree").alias("member"), "digest")
    tops = with_places(tops, "all", "member").withColumnRenamed("all", "tree")
    top_log = append_log(tops, bits)
    root = top_log.where(F.col("level") == tree_height(F.col("size"))).select("digest").first()

    runs = log.where("level = 0").select("tree", "size", F.shiftright("index", bits).alias("run")).distinct()
    inside = log.where(F.col("level") < bits).withColumn("run", F.shiftright(F.call_function("shiftleft", "index", "level"), bits))
    above = _siblings(runs.withColumn("start", F.col("run")), log, bits)
    over = _siblings(tops.select("tree", F.col("place").alias("start"), "size", "member"), top_log, 0)
    members = tops.select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), F.col("place").alias("top_place"), F.col("size").alias("top_size"))
    nodes = (inside.unionByName(above, allowMissingColumns=True).select("tree", "run", F.lit(False).alias("top"), "position", "digest")
             .unionByName(over.select(F.col("member").alias("tree"), F.lit(True).alias("top"), "position", "digest").join(runs.select("tree", "run"), "tree")))
    leaves = leaves.withColumn("run", F.shiftright("place", bits)).join(members, "tree")

    def prove(_, leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        known: dict[bool, dict[int, str]] = {False: {}, True: {}}
        for top, place, node in zip(*(nodes.column(c).to_pylist() for c in ("top", "position", "digest")), strict=True):
            known[top][place] = node
        proofs, roots = [], []
        for row in leaves.drop_columns(["k"]).to_pylist():
            group, below = fold(row["changed"] or row["digest"], row["place"], row["size"], known[False])
            found, beyond = fold(group, row["top_place"], row["top_size"], known[True])
            proofs.append(digest(*below, *beyond))
            roots.append(found)
        return pa.table([leaves.column("k"), leaves.column("digest"), leaves.column("subroot"), pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                        ["k", "leaf", "subroot", "proof_sha256", "folded_root"])

    kind = rows.schema[key].dataType.simpleString()
    proved = leaves.groupBy("tree", "run").cogroup(nodes.groupBy("tree", "run")).applyInArrow(
        prove, f"k {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    the_root = F.lit(root and root["digest"]).cast("string")
    return proved.select(F.col("k").alias(key), "leaf", "subroot", the_root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == the_root).alias("verified"))
