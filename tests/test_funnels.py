"""Page funnels against a search through each visitor's hits."""

import random
from datetime import datetime, timedelta

import pytest

from logweave.operators.funnels import page_funnel

START = datetime(1969, 12, 30, 5)
SCHEMA = "ip string, ts timestamp_ntz, path string, is_valid boolean"


def reaches(hits, prefixes, limit):
    """Steps taken in order from any start, later hits tried one by one."""
    best = 0
    for start, path in hits:
        if path.startswith(prefixes[0]):
            last, n = start, 1
            for prefix in prefixes[1:]:
                later = [ts for ts, p in hits if ts > last and p.startswith(prefix)]
                if not later or (min(later) - start).total_seconds() > limit:
                    break
                last, n = min(later), n + 1
            best = max(best, n)
    return best


@pytest.mark.parametrize("prefixes", [("/a", "/b", "/c"), ("/a", "/a", "/"), ("/ab", "/a", "/ab", "/x")])
def test_steps_equal_a_search(spark, prefixes):
    rng = random.Random(len(prefixes[0]))
    rows = [(f"ip{rng.randrange(60)}", START + timedelta(seconds=10 * rng.randrange(60)), rng.choice(["/a", "/ab", "/b", "/c1", "/C", "x", None]), True) for _ in range(500)]
    rows += [(None, None, None, False), *rows[:50]]
    visitors = {}
    for ip, ts, path, valid in rows:
        if valid and path:
            visitors.setdefault(ip, []).append((ts, path))
    found = [reaches(hits, prefixes, 100) for hits in visitors.values()]
    counts = [sum(f > n for f in found) for n in range(len(prefixes))]
    got = page_funnel(spark.createDataFrame(rows, SCHEMA), prefixes, limit_seconds=100).collect()
    assert [(r["step"], r["page_prefix"], r["visitors"], r["share"]) for r in got] == [
        (n + 1, p, c, c / counts[0]) for n, (p, c) in enumerate(zip(prefixes, counts, strict=True))]
    assert counts[0] > counts[1] > 0


def test_limits_and_empty_logs(spark):
    edge = [("in", START, "/a", True), ("in", START + timedelta(seconds=100), "/b", True), ("out", START, "/a", True), ("out", START + timedelta(seconds=101), "/b", True),
            ("same", START, "/a", True), ("same", START, "/b", True)]
    log = spark.createDataFrame(edge, SCHEMA)
    assert [r["visitors"] for r in page_funnel(log, ["/a", "/b"], 100).collect()] == [3, 1]
    assert [(r["visitors"], r["share"]) for r in page_funnel(log.limit(0), ["/a", "/b"]).collect()] == [(0, None), (0, None)]
    with pytest.raises(ValueError):
        page_funnel(log, [])
