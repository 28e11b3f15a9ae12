"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, both long): root is the least node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the least node in
    sight, so paths shorten by a factor each time and the edge table never grows.  Minima are
    combined before they are shuffled and joined back from a stored table, so a node with very
    many neighbours is split like any skewed join.  Every pass ends in a checkpoint in the shared
    folder.  The work is done once every node hangs directly on a root, which a pass sees in its first
    step.  Edges from a node to itself are ignored; no edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"), F.count_if(F.col("b") < F.col("a")).alias("smaller"), F.count("*").alias("all")).checkpoint()
        if least.where("smaller > 1 OR (smaller = 1 AND all > 1)").isEmpty():
            return least.select(F.col("a").alias("node"), "root")
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct().checkpoint())
        least = large.groupBy("a").agg(F.min("b").alias("root")).checkpoint()
        edges = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("e"))
                 .select(F.col("e.a").alias("a"), F.col("e.root").alias("b"))
                 .where("a <> b").distinct().checkpoint())
