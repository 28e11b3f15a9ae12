"""Traffic analytics over the typed access log.

Most jobs take ``log``, typed log rows (see
:func:`logweave.sources.access_log.parse_access_log`), which may still hold
repeated deliveries of a line; each job keeps one valid row per physical line
over just the columns it uses (:func:`~logweave.sources.access_log.distinct_hits`).  The
``*_raw`` variants take the raw ``lines`` and key every line by a text rule,
malformed lines included, as line-oriented scripts over the same files would.

All aggregates are plain ``groupBy`` aggregates, so Spark combines partial
results inside each task before shuffling; a client address that holds a
large share of all lines becomes one partial row per task, not a hot shuffle
partition.  Top-k results use ``orderBy().limit()`` (bounded per task).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.time import hour_of_day
from logweave.functions.url import site_domain
from logweave.operators.relational import filter_in, semi_join, top_k, top_k_per_group
from logweave.sources.access_log import LINE_KEY, distinct_hits, file_day, parse_access_log


def _valid(log: DataFrame, *cols: str) -> DataFrame:
    return distinct_hits(log, *cols)


def _raw(lines: DataFrame, *exprs) -> DataFrame:
    """Per physical line, the given expressions of its raw text (copies collapse)."""
    return lines.select(*LINE_KEY, *exprs).distinct().drop(*LINE_KEY)


def ip_needle_hits(log: DataFrame, needle: str = "7", k: int = 10) -> DataFrame:
    """Top-k addresses by hits, counting only addresses whose text holds ``needle``.

    Other addresses take part with 0.  Ties break by address ascending.
    """
    counts = _valid(log, "ip").groupBy("ip").agg(
        F.count_if(F.col("ip").contains(needle)).cast("bigint").alias("hits"))
    return top_k(counts, "hits", ["ip"], k)


def ip_needle_hits_raw(lines: DataFrame, needle: str = "7", k: int = 10) -> DataFrame:
    """The needle count keyed by each raw line's text before its first space."""
    keyed = _raw(lines, F.substring_index("line", " ", 1).alias("ip"))
    counts = keyed.groupBy("ip").agg(F.count_if(F.col("ip").contains(needle)).cast("bigint").alias("hits"))
    return top_k(counts, "hits", ["ip"], k)


def top_ips_by_bytes(log: DataFrame, k: int = 20) -> DataFrame:
    """Top-k addresses by response bytes over all statuses (``-`` counts 0)."""
    sums = _valid(log, "ip", "bytes").groupBy("ip").agg(F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
    return top_k(sums, "bytes", ["ip"], k)


def top_ips_by_bytes_raw(lines: DataFrame, k: int = 20) -> DataFrame:
    """Byte totals where only valid lines with a digits-and-dots host keep their key.

    Every other line is pooled under ``blank`` with 0 bytes.
    """
    log = parse_access_log(lines)
    narrow = F.col("is_valid") & F.col("ip").rlike(r"^[0-9.]+$")
    keyed = log.select(
        *LINE_KEY,
        F.when(narrow, F.col("ip")).otherwise(F.lit("blank")).alias("ip"),
        F.when(narrow, F.coalesce("bytes", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("b"),
    ).distinct()
    sums = keyed.groupBy("ip").agg(F.sum("b").alias("bytes"))
    return top_k(sums, "bytes", ["ip"], k)


def hits_by_hour(log: DataFrame) -> DataFrame:
    """Valid hits per two-digit hour of the logged wall clock, ascending."""
    return (_valid(log, "ts").groupBy(hour_of_day("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("hits")).orderBy("hour"))


def hits_by_hour_raw(lines: DataFrame) -> DataFrame:
    """Hits keyed by the raw text between a line's first and second ':'.

    A line without ':' counts as ``blank``; the key runs to the end of the line
    when there is only one ':'.
    """
    line = F.col("line")
    key = F.when(F.instr(line, ":") == 0, F.lit("blank")).otherwise(
        F.substring_index(F.substring_index(line, ":", 2), ":", -1))
    return (_raw(lines, key.alias("hour")).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("hits")).orderBy("hour"))


def hits_by_hour_for_file_day(log: DataFrame, day: str) -> DataFrame:
    """Hourly valid hits of the log files rotated for ``day`` (all servers)."""
    files = log.filter(F.col("log_file").endswith(f"access.log.{day}"))
    return hits_by_hour(files)


def top_pages_of_top_visitors(log: DataFrame, prefix: str = "/id", n_visitors: int = 100,
                              k: int = 20) -> DataFrame:
    """Rank pages by hits from the ``n_visitors`` busiest addresses on prefixed pages.

    Hits are counted only on valid lines whose path starts with ``prefix``.
    """
    pages = _valid(log, "ip", "path").filter(F.col("path").startswith(prefix))
    return _pages_of_busiest(pages.withColumnRenamed("path", "page"), n_visitors, k)


def _pages_of_busiest(pages: DataFrame, n_visitors: int, k: int) -> DataFrame:
    """The ``k`` top pages among hits (``ip, page``) of the ``n_visitors`` busiest addresses.

    Hits are counted once per address and page; both rankings add up these counts.
    The visitor set is a bounded top-k, broadcast into a semi-join.
    """
    counts = pages.groupBy("ip", "page").agg(F.count(F.lit(1)).alias("hits"))
    per_ip = counts.groupBy("ip").agg(F.sum("hits").alias("hits"))
    top_ips = top_k(per_ip, "hits", ["ip"], n_visitors).select("ip")
    ranked = semi_join(counts, top_ips, "ip").groupBy("page").agg(F.sum("hits").alias("hits"))
    return top_k(ranked, "hits", ["page"], k)


def top_pages_of_top_visitors_raw(lines: DataFrame, prefix: str = "/id", n_visitors: int = 100,
                                  k: int = 20) -> DataFrame:
    """The same ranking over raw lines, where every non-prefixed hit and bad line
    becomes one competing (``blank``, ``blank``) visitor and page."""
    pieces = F.split(F.col("line"), '"', -1)
    ip = F.substring_index(F.get(pieces, 0), " ", 1)
    page = F.get(F.split(F.get(pieces, 1), " ", -1), 1)
    ok = (F.size(pieces) >= 2) & F.coalesce(page.startswith(prefix), F.lit(False))
    pairs = _raw(lines,
                 F.when(ok, ip).otherwise(F.lit("blank")).alias("ip"),
                 F.when(ok, page).otherwise(F.lit("blank")).alias("page"))
    return _pages_of_busiest(pairs, n_visitors, k)


def id_page_hits(log: DataFrame, prefix: str = "/id") -> DataFrame:
    """Hits and distinct visitors per exact page path starting with ``prefix``."""
    return (_valid(log, "path", "ip").filter(F.col("path").startswith(prefix))
            .groupBy(F.col("path").alias("page"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("visitors")))


def status_by_hour(log: DataFrame) -> DataFrame:
    return (_valid(log, "ts", "status").groupBy(hour_of_day("ts").alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("hits")))


def bytes_by_status(log: DataFrame) -> DataFrame:
    return _valid(log, "status", "bytes").groupBy("status").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
        F.count_if(F.col("bytes").isNull()).cast("bigint").alias("no_size"),
    )


def top_error_paths(log: DataFrame, k: int = 20) -> DataFrame:
    """The k paths most requested with status 404, with distinct clients."""
    errs = (_valid(log, "status", "path", "ip").filter((F.col("status") == 404) & F.col("path").isNotNull())
            .groupBy("path").agg(F.count(F.lit(1)).alias("hits"),
                                 F.count_distinct("ip").alias("clients")))
    return top_k(errs, "hits", ["path"], k)


def probe_scanner_ips(log: DataFrame, min_404: int = 5) -> DataFrame:
    """Addresses with at least ``min_404`` missing-page hits: likely scanners."""
    v = _valid(log, "ip", "status", "path")
    is404 = F.col("status") == 404
    per_ip = v.groupBy("ip").agg(
        F.count_if(is404).cast("bigint").alias("not_found"),
        F.count_distinct(F.when(is404, F.col("path"))).alias("paths"),
        F.count(F.lit(1)).alias("hits"),
    )
    return per_ip.filter(F.col("not_found") >= min_404)


def user_agent_hits(log: DataFrame) -> DataFrame:
    return _valid(log, "user_agent", "ip").groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("clients"))


def referer_domain_hits(log: DataFrame) -> DataFrame:
    """Hits per referring site domain (same URL rules as the click rollup)."""
    ref = (_valid(log, "referer").filter((F.col("referer") != "-") & (F.col("referer") != ""))
           .select(site_domain("referer").alias("domain")).filter(F.col("domain").isNotNull()))
    return ref.groupBy("domain").agg(F.count(F.lit(1)).alias("hits"))


def top_paths_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    counts = (_valid(log, "ts", "path").filter(F.col("path").isNotNull())
              .groupBy(F.to_date("ts").alias("day"), "path").agg(F.count(F.lit(1)).alias("hits")))
    return top_k_per_group(counts, ["day"], "hits", ["path"], k).select("day", "rank", "path", "hits")


def visitor_page_breadth(log: DataFrame, prefix: str = "/id") -> DataFrame:
    """Per address: hits, distinct prefixed pages, active days, first and last time."""
    return _valid(log, "ip", "path", "ts").groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(F.when(F.col("path").startswith(prefix), F.col("path"))).alias("id_pages"),
        F.count_distinct(F.to_date("ts")).alias("days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def watched_page_visits(log: DataFrame, pages: Iterable[str]) -> DataFrame:
    """Per watched page and address: hits, those with an error status, and the first and last time.

    A path counts only if it equals a listed one exactly; an empty list gives no rows.
    """
    hits = _valid(filter_in(log, "path", pages), "path", "ip", "status", "ts")
    return hits.groupBy(F.col("path").alias("page"), "ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("status").between(400, 599)).alias("errors"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def daily_unique_visitors(log: DataFrame) -> DataFrame:
    """Per logged day: hits, distinct addresses, bytes served and 4xx/5xx errors."""
    return _valid(log, "ts", "ip", "bytes", "status").groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ip").alias("visitors"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
        F.count_if(F.col("status").between(400, 599)).cast("bigint").alias("errors"),
    )


def log_day_mismatch(log: DataFrame) -> DataFrame:
    """Valid lines whose logged date differs from the day their file was rotated for."""
    v = _valid(log, "log_file", "ts").select(file_day("log_file").alias("file_day"),
                                            F.to_date("ts").alias("ts_day"))
    return (v.filter(F.col("file_day").isNotNull() & (F.col("file_day") != F.col("ts_day")))
            .groupBy("file_day", "ts_day").agg(F.count(F.lit(1)).alias("lines")))


def approx_daily_unique_visitors(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per logged day.

    Repeated lines do not change a distinct count, so this reads the parsed
    lines without the de-duplicating shuffle.
    """
    return (parsed.filter(F.col("is_valid")).groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("visitors_est")))


def approx_bytes_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p95 and p99 of response size per logged day."""
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return (_valid(log, "ts", "bytes").filter(F.col("bytes").isNotNull())
            .groupBy(F.to_date("ts").alias("day")).agg(q.alias("_q"))
            .select("day", *[F.col("_q")[i].cast("bigint").alias(n)
                             for i, n in enumerate(["p50", "p95", "p99"])]))
