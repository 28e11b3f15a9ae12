"""As-of joins: for every event, the latest fact about its key that was known at that moment.

A popular key may hold a large share of all rows, so no key is put in order as a whole.  Its
timeline is cut into stretches of fixed length; events and facts are ordered within a stretch, and
only one fact per stretch, the latest so far, is carried into the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_known(events: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, stretch: int) -> DataFrame:
    """``events`` with ``known``, a struct of the columns of ``facts`` beside its keys, or null if there was no fact yet.

    ``at`` names the time, a whole number, in both tables, and ``stretch`` is a length in its unit.
    A fact counts from its own time on.  Of several facts with the same time the greatest by the
    other columns counts.  Repeated events are kept; rows with a null time or key have no fact.
    """
    others = [c for c in facts.columns if c not in keys and c != at]
    fact, event = F.struct(at, *others), F.struct(*[F.col(c) for c in events.columns])

    def rows(df: DataFrame, known: Column | None, what: Column | None) -> DataFrame:
        return df.select(*keys, F.col(at).alias("at"), F.floor(F.col(at) / stretch).alias("part"),
                         (F.lit(None) if known is None else known).alias("known"), (F.lit(None) if what is None else what).alias("event"))

    usable = F.lit(True)
    for name in (*keys, at):
        usable = usable & F.col(name).isNotNull()
    both = rows(events.where(usable), None, event).unionByName(rows(facts.where(usable), fact, None))
    so_far = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*keys, "part").agg(F.max("known").alias("known")).withColumn("known", F.max("known").over(so_far)).where("known IS NOT NULL")
               .select(*keys, F.col(f"known.{at}").alias("at"), "part", "known", F.lit(None).alias("event")))
    until_now = Window.partitionBy(*keys, "part").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = both.unionByName(carried).withColumn("known", F.max("known").over(until_now)).where("event IS NOT NULL")
    unplaced = events.where(~usable).withColumn("known", F.lit(None))
    return matched.select("event.*", "known").unionByName(unplaced)
