"""Streaming jobs: arrival in several files, duplicates across batches, restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logweave.operators import clickstream, traffic
from logweave.sources.access_log import access_log
from logweave.sources.events import parse_user_events
from logweave.streaming import core, jobs

ACCESS = [
    ("node000/access.log.2025-11-03", 1, '10.0.0.1 - - [03/Nov/2025:10:01:00 +0400] "GET /id1 HTTP/1.1" 200 10 "-" "a"'),
    ("node000/access.log.2025-11-03", 2, '10.0.0.2 - - [03/Nov/2025:10:02:00 +0400] "GET /id2 HTTP/1.1" 404 - "-" "a"'),
    ("node000/access.log.2025-11-03", 3, "garbage"),
    ("node000/access.log.2025-11-04", 1, '10.0.0.1 - - [03/Nov/2025:23:59:00 +0400] "GET /id1 HTTP/1.1" 200 5 "-" "a"'),
    ("node000/access.log.2025-11-04", 2, '10.0.0.3 - - [04/Nov/2025:11:00:00 +0400] "GET /x HTTP/1.1" 200 7 "-" "a"'),
]
SCHEMA = "log_file string, line_no bigint, line string"


def _arrive(spark, folder, name, batches, schema):
    """Write each batch of rows as one more Parquet file of the table folder."""
    path = os.path.join(folder, f"{name}.parquet")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_access_ingest_restart_and_duplicates(spark, scratch):
    data, out = f"{scratch}/in", f"{scratch}/out"
    # first arrival: three lines; a later file repeats one of them
    _arrive(spark, data, "access_lines", [ACCESS[:3]], SCHEMA)
    jobs.run_access_log_ingest(spark, data, out, max_files=1)
    _arrive(spark, data, "access_lines", [ACCESS[1:2] + ACCESS[3:], ACCESS[:1]], SCHEMA)
    jobs.run_access_log_ingest(spark, data, out, max_files=1)   # restart on the same checkpoint
    jobs.run_access_log_ingest(spark, data, out, max_files=1)   # nothing new: no change
    got = jobs.read_access_log_table(spark, out)
    want = access_log(spark.createDataFrame(ACCESS, SCHEMA))
    assert _rows(got) == _rows(want)
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_window_streams_match_batch(spark, scratch):
    data = f"{scratch}/in"
    _arrive(spark, data, "access_lines", [ACCESS[3:], ACCESS[:2], ACCESS], SCHEMA)
    out = f"{scratch}/hourly"
    jobs.run_hourly_hits(spark, data, out, max_files=1)
    hourly = _rows(jobs.read_hourly_hits(spark, out))
    assert [(str(w), n) for w, n in hourly] == [("2025-11-03 10:00:00", 2), ("2025-11-03 23:00:00", 1),
                                                ("2025-11-04 11:00:00", 1)]
    out2 = f"{scratch}/windows"
    jobs.run_traffic_windows(spark, data, out2, max_files=1)
    windows = {str(r.window_start): (r.hits, r.bytes, r.visitors) for r in jobs.read_traffic_windows(spark, out2).collect()}
    assert windows["2025-11-03 10:00:00"] == (2, 10, 2)
    batch = traffic.hits_by_hour(access_log(spark.createDataFrame(ACCESS, SCHEMA))).collect()
    assert sum(r.hits for r in batch) == sum(n for _, n in hourly)


EVENTS = [
    ("user_events/20251103/part-m-00000", 1, "u1\t1762164000\thttp://www.a.example/x"),
    ("user_events/20251103/part-m-00000", 2, "u2\t1762164000\thttp://b.example/"),
    ("user_events/20251105/part-m-00000", 1, "u1\t1762164001\thttp://a.example/late"),
    ("user_events/20251105/part-m-00000", 2, "u3\tNaN\thttp://a.example/"),
]
EV_SCHEMA = "event_file string, line_no bigint, line string"


def test_event_streams_match_batch(spark, scratch):
    data = f"{scratch}/in"
    _arrive(spark, data, "event_lines", [EVENTS[2:], EVENTS[:2]], EV_SCHEMA)
    batch_events = parse_user_events(spark.createDataFrame(EVENTS, EV_SCHEMA))
    out = f"{scratch}/rollup"
    jobs.run_daily_domain_hits(spark, data, out, max_files=1)
    assert _rows(jobs.read_daily_domain_hits(spark, out)) == _rows(clickstream.daily_domain_hits(batch_events))
    out2 = f"{scratch}/urls"
    jobs.run_url_hits(spark, data, out2, max_files=1)
    assert _rows(jobs.read_url_hits(spark, out2)) == _rows(clickstream.url_hits(batch_events))
    out3 = f"{scratch}/events"
    jobs.run_user_event_ingest(spark, data, out3, max_files=1)
    assert _rows(jobs.read_user_events(spark, out3)) == _rows(batch_events)


def test_tables_without_days_are_right_for_any_reader(spark, scratch):
    data, out = f"{scratch}/in", f"{scratch}/urls"
    _arrive(spark, data, "event_lines", [[e] for e in EVENTS[:2]], EV_SCHEMA)
    jobs.run_url_hits(spark, data, out, max_files=1)
    _arrive(spark, data, "event_lines", [EVENTS[2:], EVENTS[:1]], EV_SCHEMA)
    jobs.run_url_hits(spark, data, out, max_files=1)
    want = clickstream.url_hits(parse_user_events(spark.createDataFrame([*EVENTS, EVENTS[0]], EV_SCHEMA)))
    assert _rows(spark.read.parquet(f"{out}/counts").select("url", "hits")) == _rows(want)
    schema = "row_key string, family string, qualifier string, value string, version bigint"
    _arrive(spark, data, "cell_puts", [[("r", "colfam", "val", str(v), v)] for v in (5, 3, 9, 1)], schema)
    jobs.run_cell_merge(spark, data, f"{scratch}/cells", max_files=1)
    assert [(r.value, r.version) for r in spark.read.parquet(f"{scratch}/cells/cells").collect()] == [("9", 9)]


def test_a_batch_merged_in_part_is_not_counted_twice(spark, scratch):
    from pyspark.sql import functions as F

    from logweave.streaming.core import merge_batch

    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    path, rows = f"{scratch}/table", spark.range(40).selectExpr("id AS k", "1L AS n")
    merge_batch(rows, path, 0, ["k"], add, buckets=4)
    merge_batch(rows.where(F.pmod(F.xxhash64("k"), F.lit(4)) < 2), path, 1, ["k"], add, buckets=4)  # as if the job stopped half way
    for _ in range(2):
        merge_batch(rows, path, 1, ["k"], add, buckets=4)
        assert {tuple(r) for r in spark.read.parquet(path).select("k", "n").collect()} == {(k, 2) for k in range(40)}
    merge_batch(rows.limit(0), path, 2, ["k"], add, buckets=4)
    assert spark.read.parquet(path).count() == 40


def test_alert_is_taken_back_when_its_hour_fills_up(spark, scratch):
    def hits(ip, first, n):  # made-up log lines
        line = '{} - - [03/Nov/2025:10:{:02}:{:02} +0400] "GET / HTTP/1.1" 200 1 "-" "a"'
        return [("access.log.2025-11-03", first + i, line.format(ip, i // 60, i % 60)) for i in range(n)]

    data, out = f"{scratch}/in", f"{scratch}/alerts"
    _arrive(spark, data, "access_lines", [hits("10.0.0.1", 0, 3)], SCHEMA)
    jobs.run_heavy_client_alerts(spark, data, out)
    assert [(r.ip, r.hits, r.share) for r in spark.read.parquet(f"{out}/result").collect()] == [("10.0.0.1", 3, 1.0)]
    crowd = [row for i in range(40) for row in hits(f"10.0.1.{i}", 100 + 2 * i, 2)]
    _arrive(spark, data, "access_lines", [crowd], SCHEMA)
    jobs.run_heavy_client_alerts(spark, data, out)
    assert spark.read.parquet(f"{out}/result").count() == 0


def test_a_large_batch_is_compared_by_many_tasks(spark, scratch, monkeypatch):
    tasks = []
    monkeypatch.setattr(core, "write_batch", lambda df, *_: tasks.extend(df.groupBy(F.spark_partition_id()).count().collect()))
    batch = spark.range(0, 600_000, 1, 1).select((F.col("id") % 300_000).alias("line_no"), F.lit("2025-11-03").cast("date").alias("day"))
    core.store_new_rows(batch, f"{scratch}/out", 0, ["line_no"], "day")
    assert sum(n for _, n in tasks) == 300_000 and max(n for _, n in tasks) < 100_000
