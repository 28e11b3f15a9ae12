"""Access-log jobs over the ``access_lines`` table of a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import click_paths, funnels, servers, sessions, traffic, visitor_summaries, visitors
from logweave.operators.audit import duplicate_audit
from logweave.operators.relational import handle_malformed
from logweave.operators.text import word_count
from logweave.session import job_path
from logweave.sinks import materialize_table, save, write_result
from logweave.sources.access_log import (
    ACCESS_LOG_COLUMNS, access_log, distinct_hits, distinct_lines, file_day, parse_access_log, parsed_lines,
    positional_fields, regex_table,
)
from logweave.sources.tables import read_lines, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows parsed where read; each job keeps one row per line itself."""
    return parsed_lines(_lines(spark, data_dir))


def _saved(spark: SparkSession, data_dir: str, df: DataFrame, name: str, out_dir: str | None) -> str:
    path = out_dir or job_path(spark, data_dir, "results", name)
    write_result(df, path)
    return path


# Typed table, quarantine and audit -------------------------------------------------

def ingest_access_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      fail_on_invalid: bool = False) -> dict:
    """Parse every access-log line once into the typed table, partitioned by file day.

    Writes ``table`` (all lines, validity flag included, replacing the previous
    run) and ``quarantine`` (the invalid lines with their file and position).
    With ``fail_on_invalid`` the job fails on the first invalid line instead.
    """
    out_dir = out_dir or job_path(spark, data_dir, "access_log")
    log = access_log(_lines(spark, data_dir))
    if fail_on_invalid:
        log = handle_malformed(log, "fail")
    table = f"{out_dir}/table"
    quarantine = f"{out_dir}/quarantine"
    stored = save(log.withColumn("file_day", file_day("log_file")), table, partition_by=["file_day"])
    write_result(stored.filter(~F.col("is_valid")).select("log_file", "line_no", "line"), quarantine)
    return {"table": table, "quarantine": quarantine, "rows": stored}


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed access-log table, one row per physical line, as stored."""
    return ingest_access_log(spark, data_dir)["rows"].select(*ACCESS_LOG_COLUMNS)


def log_folder_ingest(spark: SparkSession, log_folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of plain-text access logs into the typed table, partitioned by file day.

    Every line of the files gives a row, repeated and empty ones included.
    """
    log = parse_access_log(read_lines(spark, log_folder))
    path = out_dir or job_path(spark, log_folder, "access_log", "from_text")
    return save(log.withColumn("file_day", file_day("log_file")), path, partition_by=["file_day"]).select(*ACCESS_LOG_COLUMNS)


def access_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered rows against distinct physical lines (duplicate delivery)."""
    return duplicate_audit(_lines(spark, data_dir))


def access_log_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return positional_fields(distinct_lines(_lines(spark, data_dir)))


LOG_TABLE_VIEW = "access_log_table"


def access_log_regex_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-string log table, registered as the temporary view ``access_log_table``."""
    regex_table(distinct_lines(_lines(spark, data_dir))).createOrReplaceTempView(LOG_TABLE_VIEW)
    return spark.table(LOG_TABLE_VIEW)


def access_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(distinct_lines(_lines(spark, data_dir)), "line")


# Saved reports (log folder in, result replaced on every run) -------------------------

def ip_needle_hits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       needle: str = "7", k: int = 10) -> str:
    return _saved(spark, data_dir, traffic.ip_needle_hits(_log(spark, data_dir), needle, k), "ip_needle_hits", out_dir)


def ip_needle_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    path = ip_needle_hits_job(spark, data_dir)
    return spark.read.parquet(path).orderBy(F.col("hits").desc(), "ip")


def top_ips_by_bytes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> str:
    return _saved(spark, data_dir, traffic.top_ips_by_bytes(_log(spark, data_dir), k), "top_ips_by_bytes", out_dir)


def top_ips_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    path = top_ips_by_bytes_job(spark, data_dir)
    return spark.read.parquet(path).orderBy(F.col("bytes").desc(), "ip")


def hits_by_hour_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    return _saved(spark, data_dir, traffic.hits_by_hour(_log(spark, data_dir)), "hits_by_hour", out_dir)


def hits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(hits_by_hour_job(spark, data_dir)).orderBy("hour")


def top_pages_of_top_visitors_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  n_visitors: int = 100, k: int = 20) -> str:
    result = traffic.top_pages_of_top_visitors(_log(spark, data_dir), "/id", n_visitors, k)
    return _saved(spark, data_dir, result, "top_pages_of_top_visitors", out_dir)


def top_pages_of_top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    path = top_pages_of_top_visitors_job(spark, data_dir)
    return spark.read.parquet(path).orderBy(F.col("hits").desc(), "page")


# Raw-line variants ---------------------------------------------------------------------

def ip_needle_hits_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.ip_needle_hits_raw(_lines(spark, data_dir))


def top_ips_by_bytes_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_ips_by_bytes_raw(_lines(spark, data_dir))


def hits_by_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hits_by_hour_raw(_lines(spark, data_dir))


def top_pages_of_top_visitors_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_pages_of_top_visitors_raw(_lines(spark, data_dir))


# Reports on valid lines -------------------------------------------------------------------

def hits_by_hour_for_file_day(spark: SparkSession, data_dir: str, day: str = "2025-11-10") -> DataFrame:
    """Hourly hits of one rotation day; the scan leaves out other days' lines before any is parsed."""
    return traffic.hits_by_hour_for_file_day(_log(spark, data_dir), day)


def hits_by_hour_from_table(spark: SparkSession, table: str, day: str) -> DataFrame:
    """Hourly hits of one rotation day in the table that :func:`ingest_access_log` has stored.

    ``file_day`` is the table's partition column, so only that day's files are opened.
    """
    log = spark.read.schema(f"{TYPED_HITS}, file_day date").parquet(table)
    return traffic.hits_by_hour_for_file_day(log.filter(F.col("file_day") == F.lit(day).cast("date")), day)


def id_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.id_page_hits(_log(spark, data_dir))


def status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.status_by_hour(_log(spark, data_dir))


def bytes_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.bytes_by_status(_log(spark, data_dir))


def top_error_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_error_paths(_log(spark, data_dir))


def probe_scanner_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.probe_scanner_ips(_log(spark, data_dir))


def user_agent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.user_agent_hits(_log(spark, data_dir))


def referer_domain_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.referer_domain_hits(_log(spark, data_dir))


def top_paths_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_paths_per_day(_log(spark, data_dir))


def visitor_page_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.visitor_page_breadth(_log(spark, data_dir))


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_unique_visitors(_log(spark, data_dir))


def log_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.log_day_mismatch(_log(spark, data_dir))


# Columns of the typed table that hits by hour need.
TYPED_HITS = "log_file string, line_no bigint, ts timestamp_ntz, is_valid boolean"

WATCHED_PAGES = ("/login", "/wp-login.php", "/.env", "/cgi-bin/panel.cgi")


def watched_page_visits(spark: SparkSession, data_dir: str, pages: Iterable[str] = WATCHED_PAGES) -> DataFrame:
    """Which clients asked for the pages of a watch list, how often, when, and with how many errors."""
    return traffic.watched_page_visits(_log(spark, data_dir), pages)


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_daily_unique_visitors(parse_access_log(_lines(spark, data_dir)))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_bytes_quantiles(_log(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per start day, cut at pauses of more than half an hour."""
    return sessions.sessions_by_day(distinct_hits(_log(spark, data_dir), "ip", "ts", "log_file", "line_no"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors go from one page to the next within a session."""
    return sessions.page_transitions(distinct_hits(_log(spark, data_dir), "ip", "ts", "log_file", "line_no", "path"))


FUNNEL_STEPS = ("/login", "/feed", "/search", "/id")


def page_funnel(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = FUNNEL_STEPS, limit_hours: int = 24) -> DataFrame:
    """How many visitors take the given steps in order within the time limit, and where the others drop out."""
    return funnels.page_funnel(_log(spark, data_dir), prefixes, limit_hours * 3600)


def frequent_click_paths(spark: SparkSession, data_dir: str, least_visitors: int = 5, least_share: float = 0.02) -> DataFrame:
    """The series of pages, of any length, that many visitors go through in the same order."""
    hits = distinct_hits(_log(spark, data_dir), "ip", "ts", "log_file", "line_no", "path")
    return click_paths.frequent_click_paths(hits, least_visitors, least_share)


def traffic_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table behind a traffic dashboard, every subtotal included, and return it."""
    return save(servers.traffic_cube(_log(spark, data_dir)), out_dir or job_path(spark, data_dir, "results", "traffic_cube"))


def unusual_traffic_hours(spark: SparkSession, data_dir: str, first_day: str = "2025-11-03", last_day: str = "2025-11-16") -> DataFrame:
    """Each server's hits per hour, and the hours with far more or fewer than usual at that time of day."""
    return servers.unusual_hours(_log(spark, data_dir), first_day, last_day)


# Visitor days ------------------------------------------------------------------------------

VISITOR_DATABASE = "weblogs"
VISITOR_TABLE = "visitor_days"


def visitor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise distinct (ip, day) as ``weblogs.visitor_days`` and return it."""
    vd = _visitor_days(spark, data_dir)
    name = materialize_table(spark, vd, VISITOR_DATABASE, VISITOR_TABLE,
                             job_path(spark, data_dir, "warehouse", f"{VISITOR_DATABASE}.db"))
    return spark.table(name)


def _visitor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct (ip, day) pairs do not change when a line is delivered twice,
    # so the lines are not de-duplicated first.
    return visitors.visitor_days_from_lines(_lines(spark, data_dir))


def new_visitors(spark: SparkSession, data_dir: str, day: str = "2025-11-10",
                 baseline: str | None = None) -> DataFrame:
    return visitors.new_visitors(_visitor_days(spark, data_dir), day, baseline)


def new_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors.new_visitors_by_day(_visitor_days(spark, data_dir))


def returning_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors.returning_visitors_by_day(_visitor_days(spark, data_dir))


def first_seen_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitors.first_seen_visitors_by_day(_visitor_days(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen on each day, how many come back so many days later."""
    return visitors.visitor_retention(_visitor_days(spark, data_dir))


def summarize_visitors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Store one small summary of each day's visitors; returns its path."""
    return _saved(spark, data_dir, visitor_summaries.summarize_days(_visitor_days(spark, data_dir)), "visitor_summaries", out_dir)


def range_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors and first-time visitors of every requested range of days, estimated from the stored summaries alone."""
    summaries = spark.read.schema("day date, visitors binary").parquet(summarize_visitors(spark, data_dir))
    return visitor_summaries.range_new_visitors(summaries, read_table(spark, data_dir, "range_requests"))
