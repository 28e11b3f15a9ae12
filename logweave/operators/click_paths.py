"""Frequent click paths: the series of pages that many visitors go through in the same order.

Paths grow by one page at a time.  For every visitor who follows a path only the earliest place
where it can end is kept; the path goes on to a page if the visitor has a hit on that page later
than that place.  A path is tried only if it is frequent without its last and without its first
page.  The next hit is found by an as-of join, so that a crawler's history spreads over many tasks.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.as_of import latest_known
from logweave.operators.graph import stored

_HITS_BITS = 24  # a visitor's hits within one second are told apart by this many bits
_HOUR = 3600 << _HITS_BITS


def _places(hits: DataFrame) -> DataFrame:
    """``ip, path, place``: a number that rises along each visitor's history."""
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    order = Window.partitionBy("ip", "ts").orderBy("log_file", "line_no")
    return hits.select("ip", "path", (F.shiftleft(second, _HITS_BITS) + F.row_number().over(order)).alias("place"))


def frequent_click_paths(hits: DataFrame, least_visitors: int = 5, least_share: float = 0.02) -> DataFrame:
    """``pages, visitors, share`` of every path that enough visitors follow, of any length.

    ``hits`` has ``ip, ts, log_file, line_no, path``, one row per line; hits without a path are left
    out.  Other pages may lie between those of a path.  A path needs ``least_visitors`` visitors and
    ``least_share`` of all visitors; a log without hits gives no rows.
    """
    hits = stored(hits.where("path IS NOT NULL"))  # read three times below, and parsing takes longest
    total = hits.select("ip").distinct().count()
    least = max(least_visitors, 1, int((Decimal(str(least_share)) * total).to_integral_value(ROUND_CEILING)))
    pages = stored(hits.groupBy("path").agg(F.count_distinct("ip").alias("visitors")).where(F.col("visitors") >= least))
    visits = stored(_places(hits).join(pages.select("path"), "path"))
    facts = visits.select("ip", "path", (-F.col("place")).alias("at"))

    found = visits.groupBy("ip", "path").agg(F.min("place").alias("place")).select("ip", F.array("path").alias("pages"), "place")
    frequent = pages.select(F.array("path").alias("pages"), "visitors")
    levels = [frequent]
    while not frequent.isEmpty():
        length = F.size("pages")
        longer = frequent.select("pages", F.slice("pages", F.lit(2), length - 1).alias("shared")).join(
            frequent.select(F.slice("pages", F.lit(1), length - 1).alias("shared"), F.element_at("pages", -1).alias("path")), "shared")
        tried = found.join(longer.select("pages", "path"), "pages").select("ip", "path", "pages", (-F.col("place") - 1).alias("at"))
        reached = latest_known(tried, facts, ["ip", "path"], "at", _HOUR).where("known IS NOT NULL")
        grown = stored(reached.select("ip", F.concat("pages", F.array("path")).alias("pages"), (-F.col("known.at")).alias("place")))
        frequent = stored(grown.groupBy("pages").agg(F.count("*").alias("visitors")).where(F.col("visitors") >= least))
        found = grown.join(frequent.select("pages"), "pages")
        levels.append(frequent)
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every.select("pages", "visitors", (F.col("visitors") / F.lit(total)).alias("share"))
