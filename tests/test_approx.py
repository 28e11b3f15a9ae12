"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.operators import clickstream, traffic
from logweave.sources.access_log import access_log
from logweave.sources.events import domain_events, parse_user_events
from logweave.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_daily_unique_visitors_estimate(spark, sf):
    lines = read_table(spark, sf, "access_lines")
    est = {r.day: r.visitors_est for r in traffic.approx_daily_unique_visitors(
        __import__("logweave.sources.access_log", fromlist=["x"]).parse_access_log(lines)).collect()}
    exact = {r.day: r.visitors for r in traffic.daily_unique_visitors(access_log(lines)).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_users_estimate(spark, sf):
    ev = parse_user_events(read_table(spark, sf, "event_lines"))
    est = dict(tuple(r) for r in clickstream.approx_distinct_users_per_domain(ev).collect())
    exact = dict(tuple(r) for r in domain_events(ev).filter(F.col("user_id").isNotNull())
                 .groupBy("domain").agg(F.count_distinct("user_id")).collect())
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_bytes_quantiles_ranks(spark, sf):
    log = access_log(read_table(spark, sf, "access_lines"))
    got = {r.day: r for r in traffic.approx_bytes_quantiles(log).collect()}
    values = {}
    for r in log.filter("is_valid and bytes is not null").select(F.to_date("ts").alias("d"), "bytes").collect():
        values.setdefault(r.d, []).append(r.bytes)
    assert got.keys() == values.keys()
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = vals[max(0, int(q * n - 0.01 * n) - 1)]
            hi = vals[min(n - 1, int(q * n + 0.01 * n) + 1)]
            assert lo <= getattr(got[day], col) <= hi


def test_top_urls_heavy_hitters(spark):
    rows = [("f", i, f"u{i % 3}\t1\thttp://a.example/{'hot' if i % 4 else i}") for i in range(4000)]
    ev = parse_user_events(spark.createDataFrame(rows, "event_file string, line_no bigint, line string"))
    got = dict(tuple(r) for r in clickstream.approx_top_urls(ev).collect())
    n = 4000
    exact = dict(tuple(r) for r in clickstream.url_hits(ev).collect())
    assert "http://a.example/hot" in got
    assert all(exact[u] >= 0.001 * n and abs(exact[u] - h) <= 0.001 * n for u, h in got.items())
    assert len(got) <= 100
