"""Traffic by server: dashboards with every subtotal, and hours that stand out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.sources.access_log import distinct_hits

_DIMENSIONS = ["server", "day", "status_class"]


def server_of(log_file: str = "log_file") -> Column:
    """The part of a log file's name before its first slash."""
    return F.substring_index(log_file, "/", 1)


def traffic_cube(log: DataFrame) -> DataFrame:
    """Hits, bytes and distinct visitors by server, day and status class, with every subtotal.

    ``breakdown`` names the dimensions that a row is broken down by; the others are null.  Hits are
    first added up per visitor, so that the eight breakdowns are made from much fewer rows.
    """
    hits = distinct_hits(log, "log_file", "line_no", "ts", "status", "bytes", "ip")
    day, status_class = F.to_date("ts").alias("day"), F.floor(F.col("status") / 100).cast("int").alias("status_class")
    visitors = hits.groupBy(server_of().alias("server"), day, status_class, "ip").agg(
        F.count("*").alias("hits"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in _DIMENSIONS]).alias("breakdown")
    cube = visitors.cube(*_DIMENSIONS).agg(chosen, F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"), F.count_distinct("ip").alias("visitors"))
    return cube.select("breakdown", *_DIMENSIONS, "hits", "bytes", "visitors")


def _median(values: Column) -> Column:
    """Median of an array without nulls; the mean of the middle two of an even number."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / 2.0


def unusual_hours(log: DataFrame, first_day: str, last_day: str, times: float = 5.0) -> DataFrame:
    """Every server's hits per clock hour of some days, what is usual at that hour, and whether they stand out.

    ``expected`` is the median of the same hour over all the days, ``spread`` the median distance
    from it.  An hour is unusual if it differs by more than ``times`` the spread, 1 at least.
    A server has at most one row per hour of the days, so its hours are compared inside one row.
    """
    days = [str(dt.date.fromordinal(n)) for n in range(dt.date.fromisoformat(first_day).toordinal(), dt.date.fromisoformat(last_day).toordinal() + 1)]
    hits = distinct_hits(log, "log_file", "line_no", "ts").where(F.to_date("ts").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    hours = hits.groupBy(server_of().alias("server"), F.date_trunc("hour", "ts").alias("hour_start")).agg(F.count("*").alias("hits"))
    servers = hours.groupBy("server").agg(F.map_from_entries(F.collect_list(F.struct(F.date_format("hour_start", "yyyy-MM-dd H"), "hits"))).alias("counts"))
    clock = servers.select("server", "counts", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    starts = F.transform(F.array(*map(F.lit, days)), lambda d: F.concat(d, F.lit(" "), F.col("hour")))
    clock = clock.select("server", starts.alias("starts"), F.transform(starts, lambda s: F.coalesce(F.try_element_at("counts", s), F.lit(0))).alias("hits"))
    clock = clock.withColumn("expected", _median(F.col("hits")))
    clock = clock.withColumn("spread", _median(F.transform("hits", lambda h: F.abs(h - F.col("expected")))))
    rows = clock.select("server", "expected", "spread", F.inline(F.arrays_zip("starts", "hits")))
    return rows.select("server", F.to_timestamp_ntz("starts", F.lit("yyyy-MM-dd H")).alias("hour_start"), "hits", "expected", "spread",
                       (F.abs(F.col("hits") - F.col("expected")) > times * F.greatest("spread", F.lit(1.0))).alias("unusual"))
