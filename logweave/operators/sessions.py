"""Visitor sessions: a client's hits cut at pauses, and the paths through pages inside them.

A crawler may send a tenth of all hits, so no client is put in order as a whole.  Hits are ordered
within an hour of a client; only one summary row per hour is carried along the client's timeline
to tell whether a session goes on from the hour before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
_ORDER = ["ts", "log_file", "line_no"]


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def sessions_of_hits(hits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``hits`` with ``hour`` and ``session``, a number that tells one client's sessions apart.

    ``hits`` has ``ip, ts, log_file, line_no``, one row per line.  A hit at most ``gap_seconds``
    after the client's hit before it belongs to the same session.
    """
    hits = hits.withColumn("hour", F.date_trunc("hour", "ts"))
    in_hour = Window.partitionBy("ip", "hour").orderBy(*_ORDER)
    pause = _seconds(F.lag("ts").over(in_hour), F.col("ts")) > gap_seconds
    hits = hits.withColumn("opens", F.coalesce(pause, F.lit(False)).cast("int"))
    hours = hits.groupBy("ip", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("opens").alias("opened"))
    by_hour = Window.partitionBy("ip").orderBy("hour")
    goes_on = _seconds(F.lag("last").over(by_hour), F.col("first")) <= gap_seconds
    hours = hours.withColumn("opened_first", F.when(goes_on, 0).otherwise(1))
    before = F.sum(F.col("opened") + F.col("opened_first")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("ip", "hour", (F.coalesce(before, F.lit(0)) + F.col("opened_first")).alias("base"))
    return (hits.withColumn("inside", F.sum("opens").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
            .join(hours, ["ip", "hour"]).withColumn("session", F.col("base") + F.col("inside"))
            .drop("opens", "inside", "base"))


def sessions_by_day(hits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per day, the sessions that start on it, their hits and their lengths in seconds."""
    sessions = (sessions_of_hits(hits, gap_seconds).groupBy("ip", "session")
                .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("hits")))
    length = _seconds(F.col("first"), F.col("last"))
    return sessions.groupBy(F.to_date("first").alias("day")).agg(
        F.count("*").alias("sessions"), F.sum("hits").alias("hits"), F.count_if(F.col("hits") == 1).alias("single_hit"),
        F.avg(length).alias("avg_length_s"), F.max(length).alias("max_length_s"))


def page_transitions(hits: DataFrame, page_prefix: str = "/id", gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """How often a page hit is followed by another page hit of the same session, per pair of pages.

    ``hits`` also has ``path``.  Hits on other paths keep a session going but are no step.
    """
    pages = sessions_of_hits(hits, gap_seconds).filter(F.col("path").startswith(page_prefix))
    in_hour = Window.partitionBy("ip", "hour", "session").orderBy(*_ORDER)
    steps = pages.select("ip", "hour", "session", F.col("path").alias("to_page"), F.lag("path").over(in_hour).alias("inside"))
    last = pages.groupBy("ip", "session", "hour").agg(F.max(F.struct(*_ORDER, "path")).alias("last"))
    carried = last.select("ip", "session", "hour", F.lag("last.path").over(Window.partitionBy("ip", "session").orderBy("hour")).alias("carried"))
    return (steps.join(carried.filter("carried IS NOT NULL"), ["ip", "session", "hour"], "left")
            .select(F.coalesce("inside", "carried").alias("from_page"), "to_page").filter("from_page IS NOT NULL")
            .groupBy("from_page", "to_page").agg(F.count("*").alias("transitions")))
