"""Streaming jobs: continuous ingest and continuously maintained rollups.

Each job has a ``run_*`` function that processes whatever input is available
(``available_now=True``) or keeps running, an output reader ``read_*`` that
returns the current result, and a ``(spark, data_dir)`` function that does both
with its output and checkpoint under the session's shared folder.  Results
are plain tables that each batch brings up to date.  See
:mod:`logweave.streaming.core` for the pattern.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import clickstream, keyed, visitors
from logweave.operators.relational import days_of, on_days
from logweave.session import job_path
from logweave.sources.access_log import (
    ACCESS_LOG_COLUMNS, LINE_KEY, file_day, parse_access_log,
)
from logweave.sources.events import EVENT_COLUMNS, domain_events, parse_user_events
from logweave.sources.tables import SCHEMAS
from logweave.streaming.core import (
    merge_batch, read_batches, read_days, replace_days, run_until_caught_up, store_new_rows, stream_table, write_batch,
)


def _out_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return job_path(spark, data_dir, "streams", name)


INVALID_LINE = "log_file string, line_no bigint, line string"


# Access-log ingest ------------------------------------------------------------------------

def run_access_log_ingest(spark: SparkSession, data_dir: str, out_dir: str,
                          available_now: bool = True, max_files: int | None = None) -> None:
    """Append newly arrived, never-seen lines to the typed table; invalid ones to quarantine."""
    table, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        days = store_new_rows(batch, table, batch_id, LINE_KEY, "file_day")
        added = batch.sparkSession.read.schema(f"{INVALID_LINE}, file_day date, batch_id bigint, is_valid boolean").parquet(table)
        invalid = added.filter(on_days("file_day", days) & (F.col("batch_id") == batch_id) & ~F.col("is_valid"))
        write_batch(invalid.select(*LINE_KEY, "line"), quarantine, batch_id)
        batch.unpersist()

    parsed = parse_access_log(stream_table(spark, data_dir, "access_lines", max_files)).withColumn("file_day", file_day("log_file"))
    run_until_caught_up(parsed, handle, f"{out_dir}/checkpoint", available_now=available_now)


def read_access_log_table(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = parse_access_log(spark.createDataFrame([], SCHEMAS["access_lines"])).schema
    return read_batches(spark, f"{out_dir}/table", columns).select(*ACCESS_LOG_COLUMNS)


def access_log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "access_log_ingest", data_dir)
    run_access_log_ingest(spark, data_dir, out)
    return read_access_log_table(spark, out)


# User-event ingest ---------------------------------------------------------------------------

def run_user_event_ingest(spark: SparkSession, data_dir: str, out_dir: str,
                          available_now: bool = True, max_files: int | None = None) -> None:
    table = f"{out_dir}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    events = parse_user_events(stream_table(spark, data_dir, "event_lines", max_files))
    run_until_caught_up(events, handle, f"{out_dir}/checkpoint", available_now=available_now)


def read_user_events(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = parse_user_events(spark.createDataFrame([], SCHEMAS["event_lines"])).schema
    return read_batches(spark, f"{out_dir}/table", columns).select(*EVENT_COLUMNS)


def user_event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "user_event_ingest", data_dir)
    run_user_event_ingest(spark, data_dir, out)
    return read_user_events(spark, out)


# Cell writes ------------------------------------------------------------------------------------

def run_cell_merge(spark: SparkSession, data_dir: str, out_dir: str,
                   available_now: bool = True, max_files: int | None = None) -> None:
    """Keep the current cells in ``cells``: each batch's writes are merged into the rows they touch.

    The winner of a cell (highest version, then greatest value) is a maximum, so the
    order in which writes arrive does not matter.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(keyed.current_cells(batch), f"{out_dir}/cells", batch_id, ["row_key"], keyed.current_cells)

    run_until_caught_up(stream_table(spark, data_dir, "cell_puts", max_files), handle,
                        f"{out_dir}/checkpoint", available_now=available_now)


def read_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_days(spark, f"{out_dir}/cells", "row_key string, family string, qualifier string, value string, version bigint").select(*keyed.CELL_COLUMNS)


def cell_put_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "cell_merge", data_dir)
    run_cell_merge(spark, data_dir, out)
    return read_cells(spark, out)


ROLLUP = "domain string, hits bigint, day date"


# Event rollups ----------------------------------------------------------------------------------

def run_daily_domain_hits(spark: SparkSession, data_dir: str, out_dir: str, tz: str = "UTC",
                          available_now: bool = True, max_files: int | None = None) -> None:
    """Keep the (day, domain) counts in ``rollup``, from the counts that each batch adds."""
    added = f"{out_dir}/added"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = domain_events(batch, tz).groupBy("day", "domain").agg(F.count(F.lit(1)).alias("hits")).persist()
        write_batch(counts, added, batch_id, ["day"])
        days = days_of(counts, "day")
        stored = read_batches(batch.sparkSession, added, ROLLUP).filter(on_days("day", days) & (F.col("batch_id") <= batch_id))
        replace_days(stored.groupBy("day", "domain").agg(F.sum("hits").alias("hits")), f"{out_dir}/rollup", days)
        counts.unpersist()

    events = parse_user_events(stream_table(spark, data_dir, "event_lines", max_files))
    run_until_caught_up(events, handle, f"{out_dir}/checkpoint", available_now=available_now)


def read_daily_domain_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_days(spark, f"{out_dir}/rollup", ROLLUP).select("day", "domain", "hits")


def daily_domain_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "daily_domain_hits", data_dir)
    run_daily_domain_hits(spark, data_dir, out)
    return read_daily_domain_hits(spark, out)


def _sum_urls(rows: DataFrame) -> DataFrame:
    return rows.groupBy("url").agg(F.sum("hits").alias("hits"))


def run_url_hits(spark: SparkSession, data_dir: str, out_dir: str,
                 available_now: bool = True, max_files: int | None = None) -> None:
    """Keep the hits of every URL in ``counts``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(clickstream.url_hits(batch), f"{out_dir}/counts", batch_id, ["url"], _sum_urls)

    events = parse_user_events(stream_table(spark, data_dir, "event_lines", max_files))
    run_until_caught_up(events, handle, f"{out_dir}/checkpoint", available_now=available_now)


def read_url_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_days(spark, f"{out_dir}/counts", "url string, hits bigint").select("url", "hits")


def url_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "url_hits", data_dir)
    run_url_hits(spark, data_dir, out)
    return read_url_hits(spark, out)


# Access-log windows -------------------------------------------------------------------------------

CLIENT_WINDOWS = "ip string, window_start timestamp_ntz, hits bigint, bytes bigint, day date"


def _run_day_results(spark: SparkSession, data_dir: str, out_dir: str, window: str, summary: Callable[[DataFrame], DataFrame],
                     available_now: bool, max_files: int | None) -> None:
    """Keep ``summary`` of each client's hits per ``window`` in ``result``, by the day of their time.

    A batch's hits are stored unless an earlier batch brought them, and are counted by client and
    window.  The days they fall in are summarised again from these counts, late hits and all.
    """
    hits, counts = f"{out_dir}/hits", f"{out_dir}/windows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        days = store_new_rows(batch, hits, batch_id, LINE_KEY, "day")
        added = read_batches(batch.sparkSession, hits, batch.schema).filter(on_days("day", days) & (F.col("batch_id") == batch_id))
        write_batch(client_windows(added, window), counts, batch_id, ["day"])
        stored = read_batches(batch.sparkSession, counts, CLIENT_WINDOWS).filter(on_days("day", days) & (F.col("batch_id") <= batch_id))
        clients = stored.groupBy("day", "window_start", "ip").agg(F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"))
        replace_days(summary(clients), f"{out_dir}/result", days)
        batch.unpersist()

    valid = parse_access_log(stream_table(spark, data_dir, "access_lines", max_files)).filter("is_valid")
    run_until_caught_up(valid.select(*LINE_KEY, "ip", "ts", "bytes", F.col("ts").cast("date").alias("day")), handle,
                        f"{out_dir}/checkpoint", available_now=available_now)


def client_windows(hits: DataFrame, duration: str) -> DataFrame:
    """Hits and bytes of every client in every window; no window spans two days."""
    return (hits.groupBy("day", F.window("ts", duration).start.alias("window_start"), "ip")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes")))


def hourly_hits(clients: DataFrame) -> DataFrame:
    return clients.groupBy("day", "window_start").agg(F.sum("hits").alias("hits"))


def run_hourly_hits(spark: SparkSession, data_dir: str, out_dir: str,
                    available_now: bool = True, max_files: int | None = None) -> None:
    _run_day_results(spark, data_dir, out_dir, "1 hour", hourly_hits, available_now, max_files)


def read_hourly_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_days(spark, f"{out_dir}/result", "window_start timestamp_ntz, hits bigint, day date").drop("day")


def hourly_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "hourly_hits", data_dir)
    run_hourly_hits(spark, data_dir, out)
    return read_hourly_hits(spark, out)


def traffic_windows(clients: DataFrame) -> DataFrame:
    return clients.groupBy("day", "window_start").agg(
        F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("visitors"))


def run_traffic_windows(spark: SparkSession, data_dir: str, out_dir: str,
                        available_now: bool = True, max_files: int | None = None) -> None:
    _run_day_results(spark, data_dir, out_dir, "5 minutes", traffic_windows, available_now, max_files)


def read_traffic_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_days(spark, f"{out_dir}/result",
                     "window_start timestamp_ntz, hits bigint, bytes bigint, visitors bigint, day date").drop("day")


def traffic_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "traffic_windows", data_dir)
    run_traffic_windows(spark, data_dir, out)
    return read_traffic_windows(spark, out)


def heavy_clients(clients: DataFrame, min_share: float = 0.05, min_hits: int = 3) -> DataFrame:
    """Clients above ``min_share`` of an hour's hits (and at least ``min_hits``)."""
    hour = ["day", "window_start"]
    totals = hourly_hits(clients).select(*hour, F.col("hits").alias("all_hits"))
    return (clients.join(totals, hour).withColumn("share", F.col("hits") / F.col("all_hits"))
            .filter((F.col("share") > min_share) & (F.col("hits") >= min_hits))
            .select("day", "window_start", "ip", "hits", "share"))


def run_heavy_client_alerts(spark: SparkSession, data_dir: str, out_dir: str,
                            available_now: bool = True, max_files: int | None = None) -> None:
    """Write alerts batch by batch; one that later hits of its hour refute is taken back."""
    _run_day_results(spark, data_dir, out_dir, "1 hour", heavy_clients, available_now, max_files)


def read_heavy_client_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_days(spark, f"{out_dir}/result",
                     "window_start timestamp_ntz, ip string, hits bigint, share double, day date").drop("day")


def heavy_client_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "heavy_clients", data_dir)
    run_heavy_client_alerts(spark, data_dir, out)
    return read_heavy_client_alerts(spark, out)


# Visitor days -------------------------------------------------------------------------------------------

def run_new_visitors_by_day(spark: SparkSession, data_dir: str, out_dir: str,
                            available_now: bool = True, max_files: int | None = None) -> None:
    """Keep each day's visitors and new visitors in ``result``; late lines also change the day after theirs."""
    path = f"{out_dir}/visitor_days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        seen = store_new_rows(batch, path, batch_id, ["ip", "day"], "day")
        before, after = F.date_sub("day", 1), F.date_add("day", 1)
        changed, needed = days_of(batch, "day", after), days_of(batch, before, "day", after)
        stored = read_batches(batch.sparkSession, path, batch.schema).filter(on_days("day", needed) & (F.col("batch_id") <= batch_id))
        result = visitors.new_visitors_by_day(stored.select("ip", "day")).filter(on_days("day", changed))
        replace_days(result, f"{out_dir}/result", seen)
        batch.unpersist()

    lines = stream_table(spark, data_dir, "access_lines", max_files)
    pairs = visitors.visitor_days_from_stream(visitors.host_and_date(lines))
    run_until_caught_up(pairs, handle, f"{out_dir}/checkpoint", available_now=available_now)


def read_new_visitors_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_days(spark, f"{out_dir}/result", "visitors bigint, new_visitors bigint, day date").select("day", "visitors", "new_visitors")


def new_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out_dir(spark, "new_visitors", data_dir)
    run_new_visitors_by_day(spark, data_dir, out)
    return read_new_visitors_by_day(spark, out)
