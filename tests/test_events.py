"""User-event parsing, the daily domain rollup and domain shares."""

from __future__ import annotations

import pytest

from logweave.functions.url import site_domain
from logweave.operators import clickstream
from logweave.sources.events import parse_user_events

EVENTS = [
    "u1\t1413316799\thttp://www.a.example/x",
    "u2\t1413316800\thttp://a.example/y",
    "u1\t1413316800\thttp://www.a.example/x",
    "u3\t1413316800\thttp://m.b.example:8080/\textra",
    "u3\t1413316800\thttp://a.example/x y",
]


def _events(spark, lines=EVENTS, file="user_events/20141015/part-m-00000"):
    df = spark.createDataFrame([(file, i + 1, s) for i, s in enumerate(lines)],
                               "event_file string, line_no bigint, line string")
    return parse_user_events(df)


def test_url_hits(spark):
    got = dict(tuple(r) for r in clickstream.url_hits(_events(spark)).collect())
    assert got == {"http://www.a.example/x": 2, "http://a.example/y": 1,
                   "http://m.b.example:8080/": 1, "http://a.example/x y": 1}


def test_daily_domain_hits_utc_and_offset(spark):
    utc = {(str(d), dom): h for d, dom, h in clickstream.daily_domain_hits(_events(spark)).collect()}
    assert utc == {("2014-10-14", "a.example"): 3, ("2014-10-14", "m.b.example"): 1}
    local = {(str(d), dom): h for d, dom, h in clickstream.daily_domain_hits(_events(spark), "+04:00").collect()}
    assert local == {("2014-10-14", "a.example"): 1, ("2014-10-15", "a.example"): 2,
                     ("2014-10-15", "m.b.example"): 1}


def test_domain_share(spark):
    daily = clickstream.daily_domain_hits(_events(spark))
    got = {d: (h, s) for d, h, s in clickstream.domain_share(daily, "2014-10-14", "2014-10-14").collect()}
    assert got == {"a.example": (3, 0.75), "m.b.example": (1, 0.25)}
    assert clickstream.domain_share(daily, "2014-10-15").count() == 0


def test_field_rules(spark):
    lines = ["", "\t\t", "a\t\t", "a b\t5\tu", "x\tNaN\tu", "x\t17e8\tu", "x\t-3\tu", "x\t 12\tu",
             "x\t1.5\tu", "\tx"]
    got = [(r.user_id, r.epoch_s, r.url) for r in _events(spark, lines).orderBy("line_no").collect()]
    assert got == [(None, None, None), (None, None, None), ("a", None, None), ("a b", 5, "u"),
                   ("x", None, "u"), ("x", None, "u"), ("x", -3, "u"), ("x", None, "u"),
                   ("x", None, "u"), ("", None, None)]


@pytest.mark.parametrize("url,domain", [
    ("http://www.a.example/x", "a.example"),
    ("https://WWW.A.example/x", "WWW.A.example"),
    ("http://www.www.a.example", "www.a.example"),
    ("http://user:pw@www.a.example:8080/p?q=1#f", "a.example"),
    ("a.example/x", None),
    ("http://a_b.example/", None),
    ("http://пример.example/", None),
    ("http://a.example/x y", None),
    ("http://a.example/x|y", None),
    ("http:///x", None),
    ("", None),
])
def test_site_domain(spark, url, domain):
    assert spark.createDataFrame([(url,)], "u string").select(site_domain("u")).first()[0] == domain


def test_requests(spark):
    daily = clickstream.daily_domain_hits(_events(spark))
    reqs = spark.createDataFrame(
        [(1, "2014-10-14", "2014-10-14"), (2, "2014-10-14", None), (3, " 2014-10-14", None),
         (4, "2014/10/14", None), (5, "2014-10-15", "2014-10-14"), (6, "2014-02-30", None)],
        "request_id bigint, from_day string, to_day string")
    got = sorted((r, d, h) for r, d, h, _ in clickstream.domain_share_requests(daily, reqs).collect())
    assert got == [(1, "a.example", 3), (1, "m.b.example", 1), (2, "a.example", 3), (2, "m.b.example", 1)]


def test_late_events(spark):
    ev = _events(spark, ["u\t1413316800\thttp://a.example/", "u\t1413500000\thttp://a.example/"],
                 file="user_events/20141017/part-m-00000")
    got = sorted((str(a), str(e), n) for a, e, n in clickstream.late_event_report(ev).collect())
    assert got == [("2014-10-17", "2014-10-14", 1), ("2014-10-17", "2014-10-16", 1)]


def test_histogram_round_trip(spark):
    daily = clickstream.daily_domain_hits(_events(spark))
    hist = clickstream.daily_domain_histogram(daily)
    exploded = hist.selectExpr("day", "explode(domain_hits) as (domain, hits)")
    assert sorted(exploded.collect()) == sorted(daily.collect())


def test_top_domains_per_day_ranks(spark):
    daily = spark.createDataFrame(
        [("2025-11-03", f"d{i:02d}", 100 - i // 2) for i in range(25)], "day string, domain string, hits bigint"
    ).selectExpr("cast(day as date) as day", "domain", "hits")
    got = [tuple(r)[1:] for r in clickstream.top_domains_per_day(daily).orderBy("rank").collect()]
    assert len(got) == 10 and got[0] == (1, "d00", 100) and got[1] == (2, "d01", 100)


def test_domain_share_by_day(spark):
    daily = clickstream.daily_domain_hits(_events(spark), "+04:00")
    got = {(str(d), dom): (h, s) for d, dom, h, s in clickstream.domain_share_by_day(daily).collect()}
    assert got == {("2014-10-14", "a.example"): (1, 1.0), ("2014-10-15", "a.example"): (2, 2 / 3),
                   ("2014-10-15", "m.b.example"): (1, 1 / 3)}


def test_incremental_rollup_reruns_change_nothing(spark, scratch):
    from logweave.plans import events as event_jobs
    from logweave.sinks import write_result

    rows = [("user_events/20141015/part-m-00000", 1, "u1\t1413316799\thttp://www.a.example/x"),
            ("user_events/20141015/part-m-00000", 2, "u2\t1413316800\thttp://b.example/"),
            ("user_events/20141016/part-m-00000", 1, "u3\t1413316801\thttp://a.example/late")]
    data = f"{scratch}/data"
    spark.createDataFrame(rows, "event_file string, line_no bigint, line string") \
        .coalesce(1).write.parquet(f"{data}/event_lines.parquet")
    state = f"{scratch}/state"
    write_result(spark.createDataFrame([], "domain string, hits bigint, day date"), f"{state}/rollup",
                 partition_by=["day"])
    write_result(spark.createDataFrame([], "day date, domain string, hits bigint, folder string"),
                 f"{state}/contributions", partition_by=["day", "folder"])
    for folder in ["user_events/20141015", "user_events/20141016", "user_events/20141016"]:
        event_jobs.update_rollup_from_folder(spark, data, folder, state)
    got = sorted(tuple(r) for r in event_jobs.read_rollup(spark, f"{state}/rollup").collect())
    want = sorted(tuple(r) for r in clickstream.daily_domain_hits(_events(spark, [r[2] for r in rows])).collect())
    assert got == want
    assert sorted(r.folder for r in event_jobs.processed_folders(spark, state).collect()) == [
        "user_events/20141015", "user_events/20141016"]
