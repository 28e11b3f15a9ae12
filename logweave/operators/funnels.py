"""Funnels: how many visitors take given steps through the site in order.

Only the seconds at which a visitor takes a step matter, so hits are first reduced to one row per
visitor and second.  A run of steps within the time limit begins in one stretch of that length and
ends in it or the next; each stretch is matched on its own with the seconds of the next one.  The
rows of a stretch are therefore limited by its seconds, however busy the visitor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_STEPS = 63


def page_funnel(log: DataFrame, prefixes: Sequence[str], limit_seconds: int = 86_400) -> DataFrame:
    """``step, page_prefix, visitors, share``: one row per step, in the order of ``prefixes``.

    ``log`` has ``ip, ts, path, is_valid``; repeated lines change nothing.  A hit takes a step when
    its path starts with the step's prefix.  A visitor reaches step n with n hits on steps 1 to n,
    each later than the one before, the last at most ``limit_seconds`` after the first.  ``share``
    is of the visitors of step 1, null if there are none.
    """
    if not 0 < len(prefixes) <= MOST_STEPS:
        raise ValueError(f"a funnel has 1 to {MOST_STEPS} steps")
    taken = F.lit(0).cast("long")
    for place, prefix in enumerate(prefixes):
        taken = taken + F.when(F.col("path").startswith(prefix), F.lit(1 << place)).otherwise(F.lit(0))
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    seconds = (log.where("is_valid").select("ip", second.alias("s"), taken.alias("taken")).where("taken > 0")
               .groupBy("ip", "s").agg(F.bit_or("taken").alias("taken")))
    own = F.floor(F.col("s") / limit_seconds)
    rows = seconds.withColumn("stretch", F.explode(F.array(own, own - 1)))

    # For each second that takes a step: the latest start from which the steps up to it were taken in order.
    earlier = Window.partitionBy("ip", "stretch").orderBy("s").rangeBetween(Window.unboundedPreceding, -1)
    reached = F.lit(0)
    for place in range(len(prefixes)):
        takes = F.col("taken").bitwiseAND(F.lit(1 << place)) != 0
        if place:
            start = F.max(f"start{place - 1}").over(earlier)
            takes = takes & (F.col("s") - start <= limit_seconds)
        else:
            start = F.col("s")
        rows = rows.withColumn(f"start{place}", F.when(takes, start))
        reached = F.when(F.col(f"start{place}").isNotNull(), place + 1).otherwise(reached)
    furthest = rows.groupBy("ip").agg(F.max(reached).alias("reached"))
    counts = furthest.agg(*[F.count_if(F.col("reached") > place).alias(f"n{place}") for place in range(len(prefixes))])
    steps = [F.struct(F.lit(place + 1).alias("step"), F.lit(prefix).alias("page_prefix"), F.col(f"n{place}").alias("visitors"),
                      (F.col(f"n{place}") / F.nullif(F.col("n0"), F.lit(0))).alias("share")) for place, prefix in enumerate(prefixes)]
    return counts.select(F.inline(F.array(*steps)))
