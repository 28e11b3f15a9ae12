"""Places of rows in a sorted order, however many rows share a group.

Rows are sorted by ranges of their order, so that a large group spreads over many tasks, and are
stored before they are numbered: a task that runs again cannot number them differently.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import work_path

PART_BITS = 33  # an id holds the number of a sorted part, then the row's place in it


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with ``id``, which rises with ``order`` and has no gaps inside a sorted part."""
    path = work_path(rows.sparkSession, "ordered", uuid4().hex)
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return rows.sparkSession.read.schema(numbered.schema).parquet(path)


def with_places(rows: DataFrame, group: str, *order: Column | str) -> DataFrame:
    """``rows`` with ``place`` (0, 1, ... within ``group``, by ``order``) and ``size``, the group's rows.

    ``group`` must not be null.
    """
    stored = in_order(rows, group, *order).withColumn("part", F.shiftright("id", PART_BITS))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (stored.groupBy(group, "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .select(group, "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")))
    return stored.join(parts, [group, "part"]).withColumn("place", F.col("id") + F.col("shift")).drop("id", "part", "shift")
