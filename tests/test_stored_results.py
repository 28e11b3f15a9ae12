"""Results that jobs store and read back: empty inputs, odd values, few files, no shared folders."""

from __future__ import annotations

import glob

import pytest
from logweave.plans import  events
from logweave.sinks import save
from logweave.sources.tables import SCHEMAS


def _tables(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return _tables(spark, str(tmp_path_factory.mktemp("empty")))


def test_urls_with_line_breaks_and_results_side_by_side(spark, scratch):
    lines = [("user_events/20251105/part-m-00000", i, f"u\t1762300800\t{url}") for i, url in enumerate(["http://a.example/x\r", "http://a.example/x", "http://b.example/"])]
    data = _tables(spark, f"{scratch}/data", event_lines=lines)
    assert {r["url"]: r["hits"] for r in events.url_hits(spark, data).collect()} == {"http://a.example/x\r": 1, "http://a.example/x": 1, "http://b.example/": 1}
    daily = events.daily_domain_hits(spark, data)
    share = events.domain_share(spark, data)
    assert sum(r["hits"] for r in daily.collect()) == sum(r["hits"] for r in share.collect()) > 0


def test_a_partition_gets_few_files(spark, scratch):
    rows = spark.range(0, 20_000, 1, 16).selectExpr("id", "id % 10 AS day")
    stored = save(rows, f"{scratch}/t", ["day"])
    assert stored.columns == ["id", "day"] and stored.count() == 20_000
    assert len(glob.glob(f"{scratch}/t/day=*/*.parquet")) <= 20
