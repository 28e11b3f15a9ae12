"""Invariants that hold on the shared tables whatever their contents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.operators import clickstream, graph, traffic
from logweave.plans import events
from logweave.sources.access_log import parsed_lines
from logweave.sources.events import parse_user_events
from logweave.sources.graph import friend_edges, friend_lists
from logweave.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_shares_sum_to_one(spark, sf):
    daily = clickstream.daily_domain_hits(parse_user_events(read_table(spark, sf, "event_lines")))
    total = clickstream.domain_share(daily, "2025-11-05", "2025-11-09").agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-9
    per_request = clickstream.domain_share_requests(daily, read_table(spark, sf, "range_requests")) \
        .groupBy("request_id").agg(F.sum("share").alias("s")).collect()
    assert per_request and all(abs(r.s - 1.0) < 1e-9 for r in per_request)


def test_pair_counts_sum(spark, sf):
    lists = friend_lists(read_table(spark, os.path.join(os.path.dirname(sf), "sf0.001"), "friend_lines"))
    edges = friend_edges(lists)
    total = graph.pair_counts(edges).agg(F.sum("mutual")).first()[0]
    degrees = edges.groupBy("owner").count().select((F.col("count") * (F.col("count") - 1) / 2).alias("p"))
    assert total == degrees.agg(F.sum("p")).first()[0]


def test_raw_hourly_counts_cover_every_line(spark, sf):
    lines = read_table(spark, sf, "access_lines")
    total = traffic.hits_by_hour_raw(lines).agg(F.sum("hits")).first()[0]
    assert total == lines.select("log_file", "line_no").distinct().count()


def test_valid_hourly_counts_cover_valid_lines(spark, sf):
    log = parsed_lines(read_table(spark, sf, "access_lines"))
    total = traffic.hits_by_hour(log).agg(F.sum("hits")).first()[0]
    assert total == log.filter("is_valid").select("log_file", "line_no").distinct().count()


def test_local_days_keep_the_same_events(spark, sf):
    ev = parse_user_events(read_table(spark, sf, "event_lines"))
    utc = clickstream.daily_domain_hits(ev).agg(F.sum("hits")).first()[0]
    local = clickstream.daily_domain_hits(ev, "+04:00").agg(F.sum("hits")).first()[0]
    assert utc == local


def _snapshot(spark, sf):
    log = parsed_lines(read_table(spark, sf, "access_lines"))
    return (sorted(traffic.hits_by_hour(log).collect()),
            sorted(traffic.daily_unique_visitors(log).collect()),
            sorted(events.daily_domain_hits_local(spark, sf).collect()))


def test_independent_of_session_zone_and_partitioning(spark, sf):
    base = _snapshot(spark, sf)
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _snapshot(spark, sf) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
