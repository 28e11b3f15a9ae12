"""Click-event jobs over the ``event_lines`` (and ``range_requests``) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import clickstream, site_sections
from logweave.operators.audit import duplicate_audit
from logweave.operators.relational import days_of, on_days
from logweave.operators.text import word_count
from logweave.session import job_path
from logweave.sinks import save, write_delimited, write_partitions, write_result, write_sorted_text
from logweave.sources.events import EVENT_COLUMNS, arrival_folder, parse_user_events
from logweave.sources.tables import read_table

ROLLUP_COLUMNS = ["day", "domain", "hits"]


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user events of a data folder, one row per event line."""
    return parse_user_events(read_table(spark, data_dir, "event_lines"))


def ingest_user_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Parse every event line into the typed events table (replacing the last run)."""
    path = out_dir or job_path(spark, data_dir, "events", "table")
    write_result(parsed_events(spark, data_dir), path)
    return path


def user_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(ingest_user_events(spark, data_dir)).select(*EVENT_COLUMNS)


def url_hits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_files: int | None = None) -> dict:
    """Save the counts as Parquet, and as ``url<TAB>hits`` lines in files sorted by url."""
    out_dir = out_dir or job_path(spark, data_dir, "results", "url_hits")
    counts = save(clickstream.url_hits(parsed_events(spark, data_dir)), f"{out_dir}/table")
    write_delimited(counts, f"{out_dir}/text", "url", n_files)
    return {"table": counts, "text": f"{out_dir}/text"}


def url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_hits_job(spark, data_dir)["table"]


def event_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write ``word<TAB>n`` lines sorted by word in byte order (range-partitioned parts)."""
    path = out_dir or job_path(spark, data_dir, "results", "event_word_count")
    counts = word_count(read_table(spark, data_dir, "event_lines"), "line")
    write_sorted_text(counts, path, "word")
    return path


def event_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    path = event_word_count_job(spark, data_dir)
    parts = F.split(F.col("value"), "\t", 2)
    # Words never hold a tab, so the first tab separates word and count.
    return spark.read.text(path).select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("n"))


def event_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows against distinct event texts (file and position ignored)."""
    lines = read_table(spark, data_dir, "event_lines")
    audit = duplicate_audit(lines.select("line"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return audit.select(total.alias("n_rows"), "n_distinct")


# Daily domain rollup ------------------------------------------------------------------------

def daily_domain_hits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          tz: str = "UTC", name: str = "daily_domain_hits") -> str:
    """Write the rollup partitioned by day, replacing the previous run of the job called ``name``."""
    path = out_dir or job_path(spark, data_dir, "rollup", name)
    write_result(clickstream.daily_domain_hits(parsed_events(spark, data_dir), tz), path, partition_by=["day"])
    return path


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("domain string, hits bigint, day date").parquet(path).select(*ROLLUP_COLUMNS)


def daily_domain_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rollup(spark, daily_domain_hits_job(spark, data_dir))


def daily_domain_hits_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.daily_domain_hits(parsed_events(spark, data_dir), "+04:00")


def domain_share(spark: SparkSession, data_dir: str, start: str = "2025-11-05",
                 end: str | None = "2025-11-09", name: str = "domain_share") -> DataFrame:
    """Shares over a day range, reading only the rollup partitions in the range."""
    return clickstream.domain_share(read_rollup(spark, daily_domain_hits_job(spark, data_dir, name=name)), start, end)


def domain_share_open_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_share(spark, data_dir, "2025-11-12", None, "domain_share_open_end")


def domain_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, each domain's share of that day's hits, from the stored rollup."""
    return clickstream.domain_share_by_day(read_rollup(spark, daily_domain_hits_job(spark, data_dir, name="domain_share_by_day")))


def domain_share_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = read_rollup(spark, daily_domain_hits_job(spark, data_dir, name="domain_share_requests"))
    return clickstream.domain_share_requests(daily, read_table(spark, data_dir, "range_requests"))


def daily_domain_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.daily_domain_histogram(clickstream.daily_domain_hits(parsed_events(spark, data_dir)))


def top_domains_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.top_domains_per_day(clickstream.daily_domain_hits(parsed_events(spark, data_dir)))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.late_event_report(parsed_events(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.user_daily_activity(parsed_events(spark, data_dir))


def approx_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.approx_top_urls(parsed_events(spark, data_dir))


def approx_distinct_users_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.approx_distinct_users_per_domain(parsed_events(spark, data_dir))


def related_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.related_domains(parsed_events(spark, data_dir))


# Incremental rollup, one arrival folder at a time --------------------------------------------

def update_rollup_from_folder(spark: SparkSession, data_dir: str, folder: str, state_dir: str,
                              tz: str = "UTC") -> None:
    """Merge one arrival folder's counts into the rollup; rerunning a folder changes nothing.

    Each folder's contribution is stored by day and folder in a contributions
    table (replaced, never added to, on a rerun), and the folder is recorded as
    processed.  The rollup partitions for the days the folder touched are then
    recomputed from the contributions to those days, the only ones that are read,
    and replaced, so late events update earlier days.
    """
    # The prefix test reaches the Parquet scan; the folder test keeps it exact.
    lines = read_table(spark, data_dir, "event_lines").filter(
        F.col("event_file").startswith(folder + "/") & (arrival_folder("event_file") == folder))
    events = parse_user_events(lines)
    contrib_path = f"{state_dir}/contributions"
    contrib = clickstream.daily_domain_hits(events, tz).withColumn("folder", F.lit(folder)).persist()
    write_partitions(contrib, contrib_path, ["day", "folder"])
    touched = on_days("day", days_of(contrib, "day"))
    contrib.unpersist()
    processed = spark.createDataFrame([(folder,)], "folder string")
    write_partitions(processed.withColumn("f", F.col("folder")), f"{state_dir}/processed", ["f"])
    all_contrib = spark.read.schema("domain string, hits bigint, day date, folder string").parquet(contrib_path)
    merged = all_contrib.filter(touched).groupBy("day", "domain").agg(F.sum("hits").alias("hits"))
    write_partitions(merged.select("domain", "hits", "day"), f"{state_dir}/rollup", ["day"])


def processed_folders(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/processed").select("folder")


def daily_domain_hits_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every arrival folder in date order (the last one twice, as a retry)."""
    state_dir = job_path(spark, data_dir, "rollup", "incremental")
    folders = [r["folder"] for r in read_table(spark, data_dir, "event_lines")
               .select(arrival_folder("event_file").alias("folder")).distinct().orderBy("folder").collect()]
    write_result(spark.createDataFrame([], "day date, domain string, hits bigint")
                 .select("domain", "hits", "day"), f"{state_dir}/rollup", partition_by=["day"])
    write_result(spark.createDataFrame([], "folder string, day date, domain string, hits bigint")
                 .select("domain", "hits", "day", "folder"), f"{state_dir}/contributions",
                 partition_by=["day", "folder"])
    for folder in folders + folders[-1:]:
        update_rollup_from_folder(spark, data_dir, folder, state_dir)
    return read_rollup(spark, f"{state_dir}/rollup")


def heavy_site_sections(spark: SparkSession, data_dir: str, least_share: float = 0.01) -> DataFrame:
    """The parts of all visited sites that draw much of the traffic by themselves."""
    return site_sections.heavy_sections(parsed_events(spark, data_dir), least_share)
