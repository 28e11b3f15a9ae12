"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from logweave.operators import clickstream, traffic
from logweave.plans import access, events, graph
from logweave.sources.access_log import access_log
from logweave.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["top_pages_of_top_visitors", "hits_by_hour", "daily_unique_visitors",
                                  "top_paths_per_day", "visitor_page_breadth", "new_visitors_by_day"])
def test_access_jobs_stay_in_the_jvm(spark, sf, name):
    fn = getattr(traffic, name, None)
    df = fn(access_log(read_table(spark, sf, "access_lines"))) if fn else getattr(access, name)(spark, sf)
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_event_and_graph_jobs_stay_in_the_jvm(spark, sf):
    for df in (events.daily_domain_histogram(spark, sf), events.user_daily_activity(spark, sf),
               graph.top_hub_owners(spark, sf), graph.mutual_pairs_not_friends(spark, sf)):
        assert not any(node in plan_of(df) for node in PYTHON_NODES)


def test_top_visitors_semi_join_is_broadcast(spark, sf):
    """A top-k list proves small at run time, so adaptive execution broadcasts it without a hint."""
    df = traffic.top_pages_of_top_visitors(access_log(read_table(spark, sf, "access_lines")))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_range_query_prunes_rollup_partitions(spark, sf):
    path = events.daily_domain_hits_job(spark, sf)
    df = clickstream.domain_share(events.read_rollup(spark, path), "2025-11-05", "2025-11-09")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2025-11-05" in plan


def test_top_per_day_limits_before_shuffle(spark, sf):
    df = events.top_domains_per_day(spark, sf)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_single_day_report_reads_one_partition(spark, sf):
    table = access.ingest_access_log(spark, sf)["table"]
    df = access.hits_by_hour_from_table(spark, table, "2025-11-10")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_day" in plan
    raw = traffic.hits_by_hour_for_file_day(access_log(read_table(spark, sf, "access_lines")), "2025-11-10")
    assert sorted(df.collect()) == sorted(raw.collect())


def test_single_day_report_parses_only_its_own_lines(spark, sf):
    plan = plan_of(access.hits_by_hour_for_file_day(spark, sf))
    scan = plan[plan.index("FileScan"):]
    assert "StringEndsWith(log_file,access.log.2025-11-10)" in scan
    assert plan.index("Generate") < plan.index("Filter (isnotnull(log_file") < plan.index("FileScan")
