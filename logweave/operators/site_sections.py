"""Heavy parts of visited sites, from whole domains down to single pages.

A section counts only what its listed subsections leave over, so a busy page does not drag its
folders and its domain into the list.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.graph import stored
from logweave.sources.events import domain_events


def _with_sections(events: DataFrame) -> DataFrame:
    """``pieces, hits``: the domain and the path's pieces of all events, added up."""
    rest = F.regexp_extract("url", r"^[^:]*://[^/?#]*([^?#]*)", 1)
    pieces = F.concat(F.array("domain"), F.filter(F.split(rest, "/"), lambda p: p != ""))
    return domain_events(events).groupBy(pieces.alias("pieces")).agg(F.count("*").alias("hits"))


def heavy_sections(events: DataFrame, least_share: float = 0.01) -> DataFrame:
    """``section, hits, own_hits, own_share`` of the sections with enough hits of their own.

    A section is a domain with any number of its path's pieces.  Its own hits are those that lie in
    no listed section below it.  Only sections with enough hits in all can be listed; there are at
    most ``1 / least_share`` of these per level, and levels are settled from the deepest one up.
    """
    leaves = stored(_with_sections(events))
    total = leaves.agg(F.sum("hits")).first()[0] or 0
    least = F.lit(Decimal(str(least_share)) * total)
    every = leaves.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("pieces")), lambda n: F.slice("pieces", F.lit(1), n))).alias("pieces"), "hits")
    large = stored(every.groupBy("pieces").agg(F.sum("hits").alias("hits")).where(F.col("hits") >= least))
    # Hits of listed sections, taken from all sections above them.
    taken = None
    for depth in range(large.agg(F.max(F.size("pieces"))).first()[0] or 0, 0, -1):
        level = large.where(F.size("pieces") == depth)
        if taken is not None:
            above = taken.select(F.slice("pieces", 1, depth).alias("pieces"), "own_hits").groupBy("pieces").agg(F.sum("own_hits").alias("taken"))
            level = level.join(above, "pieces", "left")
        else:
            level = level.withColumn("taken", F.lit(0))
        level = stored(level.withColumn("own_hits", F.col("hits") - F.coalesce("taken", F.lit(0))).where(F.col("own_hits") >= least).drop("taken"))
        taken = level if taken is None else taken.unionByName(level)
    if taken is None:
        taken = large.withColumn("own_hits", F.col("hits"))
    return taken.select(F.array_join("pieces", "/").alias("section"), "hits", "own_hits", (F.col("own_hits") / F.nullif(F.lit(total), F.lit(0))).alias("own_share"))
