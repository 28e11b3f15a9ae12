"""Click-event analytics: URL counts, the daily domain rollup and domain shares.

The daily rollup (day, domain, hits) is the stored aggregate that range
queries read; it is small next to the events (one row per day and domain), so
range questions never rescan events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.time import epoch_day, parse_iso_day
from logweave.operators.graph import mutual_friend_counts, stored
from logweave.operators.relational import filter_day_range, share_of_total, top_k_per_group
from logweave.sources.events import arrival_day, domain_events


def url_hits(events: DataFrame) -> DataFrame:
    """Events per exact URL (no normalisation); rows without a URL are dropped."""
    return (events.filter(F.col("url").isNotNull()).groupBy("url")
            .agg(F.count(F.lit(1)).alias("hits")))


def daily_domain_hits(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Hits per (day in ``tz``, site domain); repeats count, late events count
    under their own day."""
    return (domain_events(events, tz).groupBy("day", "domain")
            .agg(F.count(F.lit(1)).alias("hits")))


def domain_share(daily: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Each domain's hits and fraction of all hits over an inclusive day range.

    ``end=None`` means every day on or after ``start``.  The day filter is a
    partition filter when ``daily`` is the stored rollup partitioned by day.
    """
    sums = (filter_day_range(daily, start, end).groupBy("domain")
            .agg(F.sum("hits").alias("hits")).filter(F.col("hits") > 0))
    return share_of_total(sums, "hits", "share")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with exact ``yyyy-MM-dd`` real-date bounds, end absent or not before start."""
    r = requests.select(
        "request_id",
        parse_iso_day("from_day").alias("from_d"),
        F.col("to_day").isNull().alias("open_end"),
        parse_iso_day("to_day").alias("to_d"),
    )
    return r.filter(F.col("from_d").isNotNull()
                    & (F.col("open_end") | (F.col("to_d").isNotNull() & (F.col("to_d") >= F.col("from_d")))))


def domain_share_by_day(daily: DataFrame) -> DataFrame:
    """Each domain's hits and fraction of its day's hits, for every day."""
    return share_of_total(daily.filter(F.col("hits") > 0), "hits", "share", partition_by=["day"])


def domain_share_requests(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer a batch of (request_id, from_day, to_day) range requests with shares.

    Each range is clipped to the rollup's days and expanded into one row per
    day, so the match is an equi-join on day.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    reqs = valid_requests(requests).select(
        "request_id", F.greatest("from_d", first).alias("from_d"),
        F.when(F.col("open_end"), last).otherwise(F.least("to_d", last)).alias("to_d"))
    days = reqs.filter("from_d <= to_d").select("request_id", F.explode(F.sequence("from_d", "to_d")).alias("day"))
    matched = daily.join(days, "day")
    sums = (matched.groupBy("request_id", "domain").agg(F.sum("hits").alias("hits"))
            .filter(F.col("hits") > 0))
    return share_of_total(sums, "hits", "share", partition_by=["request_id"])


def daily_domain_histogram(daily: DataFrame) -> DataFrame:
    """Per day, one map from domain to hits, built from the aggregated rollup."""
    return daily.groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("domain", "hits"))).alias("domain_hits"))


def top_domains_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_group(daily, ["day"], "hits", ["domain"], k).select("day", "rank", "domain", "hits")


def late_event_report(events: DataFrame) -> DataFrame:
    """Events per (arrival day, event day) for events that arrived after their day."""
    e = events.filter(F.col("epoch_s").isNotNull()).select(
        arrival_day("event_file").alias("arrival_day"), epoch_day("epoch_s", "UTC").alias("event_day"))
    return (e.filter(F.col("event_day").isNotNull() & (F.col("arrival_day") > F.col("event_day")))
            .groupBy("arrival_day", "event_day").agg(F.count(F.lit(1)).alias("events")))


def user_daily_activity(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per (user, day): counted events and distinct domains visited."""
    return (domain_events(events, tz).filter(F.col("user_id").isNotNull())
            .groupBy("user_id", "day")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("domain").alias("domains")))


def approx_distinct_users_per_domain(events: DataFrame, rsd: float = 0.01, tz: str = "UTC") -> DataFrame:
    """HyperLogLog++ estimate of distinct users per domain over the whole period."""
    return (domain_events(events, tz).filter(F.col("user_id").isNotNull())
            .groupBy("domain").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")))


def approx_top_urls(events: DataFrame, k: int = 100, max_items_tracked: int = 10000,
                    min_share: float = 0.002) -> DataFrame:
    """Heavy-hitter URLs from a mergeable frequent-items sketch.

    Each task builds a bounded sketch of ``max_items_tracked`` counters and the
    sketches merge; no exact per-URL count table is built.  URLs whose
    estimate is below ``min_share`` of all counted events are not reported.
    """
    counted = events.filter(F.col("url").isNotNull())
    top = counted.agg(
        F.call_function("approx_top_k", F.col("url"), F.lit(k), F.lit(max_items_tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    return (top.select(F.inline("_top"), "_n")
            .filter(F.col("count") >= F.col("_n") * F.lit(min_share))
            .select(F.col("item").alias("url"), F.col("count").cast("bigint").alias("hits_est")))


def related_domains(events: DataFrame, min_shared: int = 2, k: int = 10) -> DataFrame:
    """For every domain, the ``k`` others whose audience overlaps most with its own.

    Users and their domains are a graph like owners and their friends, so the blocked
    pair count of the friend graph finds the users that two domains share.
    """
    visits = stored(domain_events(events).filter(F.col("user_id").isNotNull())
                    .select(F.col("user_id").alias("owner"), F.col("domain").alias("friend")).distinct())
    pairs = mutual_friend_counts(visits, min_shared).withColumnRenamed("mutual", "shared")
    size = stored(visits.groupBy(F.col("friend").alias("domain")).agg(F.count(F.lit(1)).alias("users")))
    both = (pairs.select(F.col("id_hi").alias("domain"), F.col("id_lo").alias("related"), "shared")
            .join(size, "domain")
            .join(size.select(F.col("domain").alias("related"), F.col("users").alias("others")), "related")
            .withColumn("similarity", F.col("shared") / (F.col("users") + F.col("others") - F.col("shared"))))
    ways = both.select("shared", "similarity", F.inline(F.array(
        F.struct(F.col("domain"), F.col("related")), F.struct(F.col("related").alias("domain"), F.col("domain").alias("related")))))
    return top_k_per_group(ways, ["domain"], "similarity", ["related"], k).select("domain", "rank", "related", "shared", "similarity")
