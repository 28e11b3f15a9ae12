"""Shards that each hold the corpus's mixture of sources.

Within a source, rows are ranked in a seeded random order; a row's fractional rank is its place
between 0 and 1.  Sorting all rows by fractional rank interleaves the sources in proportion, and
equal cuts of that order give shards whose sizes differ by one row at most and whose share of
every source is the corpus's.

Ranks are counted in two steps so that no task ever holds a source: rows fall into narrow ranges
of their random number, the ranges are counted, and a row's rank is the count of the ranges
before its own plus its place inside it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 20_000
_FRACTIONS = 1 << 30


def _places(rows: DataFrame, group: list[str], part: str, order: list[Column | str]) -> DataFrame:
    """Add ``place``, the 0-based rank within ``group`` by ``part``, then ``order``, and ``size``, the group's rows."""
    counts = rows.groupBy(*group, part).agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*group, part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))
    inside = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order))
    return (rows.withColumn("inside", inside).join(counts, [*group, part])
            .withColumn("place", F.col("before") + F.col("inside") - 1).drop("before", "inside"))


def interleave(rows: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", stratum: str = "source",
               carried: tuple[str, ...] = (), range_rows: int = RANGE_ROWS) -> DataFrame:
    """``key``, the ``carried`` columns, ``shard`` and ``slot`` (0, 1, ... within a shard) for every row.

    The order depends on the keys and the seed alone.  Null strata form a stratum of their own;
    rows that repeat a key keep a place each.  An empty table gives no rows.
    """
    total = rows.count()
    ranges = max(1, math.ceil(total / range_rows))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_FRACTIONS))
    names = {f"c{i}": F.col(c) for i, c in enumerate(carried)}
    ties = ["chance", "k", *names]
    own = rows.select(F.col(key).alias("k"), F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"),
                      chance.alias("chance"), *[c.alias(n) for n, c in names.items()])
    own = own.withColumn("part", F.floor(F.col("chance") * ranges / _FRACTIONS))
    ranked = _places(own, ["stratum"], "part", ties)
    # A source with fewer rows than shards cannot reach them all; each such source begins at a place of its own.
    chance = (F.pmod(F.xxhash64("stratum", F.lit(seed)), F.lit(_FRACTIONS)) + 0.5) / _FRACTIONS
    offset = F.when(F.col("size") < shards, chance).otherwise(0.5)
    fraction = (F.col("place") + offset) / F.col("size")
    ranked = ranked.select("k", "stratum", *ties[:1], *names, fraction.alias("fraction")).withColumn("part", F.floor(F.col("fraction") * ranges))
    ordered = _places(ranked.withColumn("all", F.lit(0)), ["all"], "part", ["fraction", "stratum", *ties])
    shard = F.floor(F.col("place") * shards / F.col("size"))
    start = F.ceil(shard * F.col("size") / shards)
    return ordered.select(F.col("k").alias(key), *[F.col(n).alias(c) for n, c in zip(names, carried, strict=True)],
                          shard.cast("int").alias("shard"), (F.col("place") - start).cast("long").alias("slot"))


def mixture_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shards of equal row counts for a table of documents, with each text's size and checksum.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; a null text has size 1 and
    no checksum.  ``law`` names what the shards hold equal: their rows.  ``grown_shard`` is null:
    another shard would move rows between all of them.
    """
    text = F.col("text").cast("binary")
    rows = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (interleave(rows, shards, seed, carried=("size", "text_crc32"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
