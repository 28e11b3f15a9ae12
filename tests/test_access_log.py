"""Access-log parsing and traffic jobs on small hand-built lines."""

from __future__ import annotations

from logweave.operators import traffic
from logweave.sources.access_log import access_log, parse_access_log, positional_fields, regex_table
from tests.conftest import lines_df

SAMPLE = [
    '192.0.2.7 - - [20/Oct/2015:00:10:00 +0400] "GET /id1 HTTP/1.1" 200 100 "-" "ua/1 (x; rv:2)"',
    '192.0.2.7 - - [21/Oct/2015:00:20:00 +0400] "GET /id2 HTTP/1.1" 200 200 "-" "ua/1"',
    '192.0.2.8 - - [21/Oct/2015:23:59:59 +0400] "GET /id1 HTTP/1.1" 200 400 "-" "ua/1"',
    '192.0.2.8 - - [21/Oct/2015:23:00:00 +0400] "GET /a.cgi HTTP/1.1" 404 0 "-" "ua/1"',
    '192.0.2.9 - - [21/Oct/2015:05:00:00 +0400] "GET HTTP/1.1" 200 50 "-" "ua/1"',
    "garbage line",
]


def _sample(spark):
    return lines_df(spark, SAMPLE)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parse_fields_and_validity(spark):
    log = access_log(_sample(spark)).orderBy("line_no").collect()
    assert [r.is_valid for r in log] == [True] * 5 + [False]
    first = log[0]
    assert (first.ip, first.identity, first.user, first.utc_offset, first.method, first.path,
            first.status, first.bytes, first.referer, first.user_agent) == (
        "192.0.2.7", "-", "-", "+0400", "GET", "/id1", 200, 100, "-", "ua/1 (x; rv:2)")
    assert str(first.ts) == "2015-10-20 00:10:00"
    assert log[4].path is None and log[4].method == "GET"
    bad = log[5]
    assert bad.ip is None and bad.ts is None and bad.line == "garbage line"


def test_ip_needle_hits_drop_and_raw(spark):
    assert rows(traffic.ip_needle_hits(access_log(_sample(spark)))) == [
        ("192.0.2.7", 2), ("192.0.2.8", 0), ("192.0.2.9", 0)]
    assert ("garbage", 0) in rows(traffic.ip_needle_hits_raw(_sample(spark)))


def test_top_ips_by_bytes(spark):
    got = [tuple(r) for r in traffic.top_ips_by_bytes(access_log(_sample(spark))).collect()]
    assert got == [("192.0.2.8", 400), ("192.0.2.7", 300), ("192.0.2.9", 50)]
    raw = rows(traffic.top_ips_by_bytes_raw(_sample(spark)))
    assert ("blank", 0) in raw


def test_hits_by_hour(spark):
    got = [tuple(r) for r in traffic.hits_by_hour(access_log(_sample(spark))).collect()]
    assert got == [("00", 2), ("05", 1), ("23", 2)]
    raw = dict(rows(traffic.hits_by_hour_raw(_sample(spark))))
    assert raw["blank"] == 1 and raw["00"] == 2


def test_top_pages_of_top_visitors(spark):
    log = access_log(_sample(spark))
    assert rows(traffic.top_pages_of_top_visitors(log)) == [("/id1", 2), ("/id2", 1)]
    assert rows(traffic.top_pages_of_top_visitors(log, n_visitors=1)) == [("/id1", 1), ("/id2", 1)]
    raw = [tuple(r) for r in traffic.top_pages_of_top_visitors_raw(_sample(spark)).collect()]
    assert raw[0] == ("blank", 3)
    assert [tuple(r) for r in traffic.top_pages_of_top_visitors_raw(_sample(spark), n_visitors=1).collect()] == [
        ("blank", 3)]


ODD = [
    '10.0.0.1 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 304 - "-" "a"',       # size '-'
    '10.0.0.1 - - [03/Nov/2025:10:00:00 +0400] "-" 200 5 "-" "a"',                   # request '-'
    '10.0.0.1 - - [31/Feb/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-" "a"',     # 31 February
    '2001:db8::1 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-" "a"',  # IPv6 host
    "",
    '10.0.0.1 - - [03/Nov/2025:10:00:00 +0400] "GET /idea HTTP/1.1" 200 5 "-" "a"',  # /idea
    '10.0.0.1 - - [10/Mar/2024:02:30:00 -0500] "GET /x HTTP/1.1" 200 5 "-" "a"',     # DST gap in New York
    '10.0.0.1 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 2OO 5 "-" "a"',     # letter O status
    '  10.0.0.1 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-" "a"',   # leading spaces
    '10.0.0.1 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-" "a \\"q\\" b" tail\r',
]


def test_odd_lines(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = {r.line_no: r for r in access_log(lines_df(spark, ODD)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert log[1].is_valid and log[1].bytes is None and log[1].status == 304
    assert not log[2].is_valid
    assert not log[3].is_valid
    assert log[4].is_valid and log[4].ip == "2001:db8::1"
    assert not log[5].is_valid
    assert log[6].is_valid and log[6].path == "/idea"
    assert log[7].is_valid and str(log[7].ts) == "2024-03-10 02:30:00" and log[7].utc_offset == "-0500"
    assert not log[8].is_valid
    assert not log[9].is_valid
    assert log[10].is_valid and log[10].user_agent == 'a \\"q\\" b'


def test_idea_counts_as_id_page(spark):
    pages = rows(traffic.id_page_hits(access_log(lines_df(spark, ODD))))
    assert ("/idea", 1, 1) in pages


def test_duplicate_lines_counted_once(spark):
    df = lines_df(spark, SAMPLE[:2])
    doubled = df.unionByName(df)
    assert rows(traffic.hits_by_hour(access_log(doubled))) == [("00", 2)]


def test_regex_table_and_positional(spark):
    rt = {r.line_no: r for r in regex_table(_sample(spark)).collect()}
    assert (rt[1].host, rt[1].date, rt[1].request, rt[1].response_code, rt[1].response_size) == (
        "192.0.2.7", "20/Oct/2015:00:10:00", "/id1", "200", "100")
    assert all(getattr(rt[i], c) is None for i in (5, 6) for c in ("host", "date", "request"))
    pos = {r.line_no: r for r in positional_fields(_sample(spark)).collect()}
    assert pos[6].ip == "garbage" and pos[6].miss_1 == "line" and pos[6].miss_2 is None
    assert pos[1].ans_size is None and pos[1].req_time == "[20/Oct/2015:00:10:00"


def test_malformed_modes(spark):
    import pytest

    from logweave.operators.relational import handle_malformed

    parsed = parse_access_log(_sample(spark))
    assert handle_malformed(parsed, "drop").count() == 5
    with pytest.raises(Exception):
        handle_malformed(parsed, "fail").collect()
    assert handle_malformed(parsed, "keep").count() == 6


def test_log_day_mismatch_and_daily(spark):
    log = access_log(_sample(spark))
    mism = rows(traffic.log_day_mismatch(log))
    assert [(str(a), str(b), n) for a, b, n in mism] == [("2015-10-21", "2015-10-20", 1)]
    daily = {str(r.day): (r.hits, r.visitors, r.bytes, r.errors) for r in traffic.daily_unique_visitors(log).collect()}
    assert daily == {"2015-10-20": (1, 1, 100, 0), "2015-10-21": (4, 3, 650, 1)}


# Lines made up for the test: quotes inside the head, agents holding quotes,
# tabs, doubled spaces, line breaks and empty requests.
TRICKY = [
    'a"b - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +04"00] "GET /x HTTP/1.1" 200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-" "a "b" c" tail',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-" "a',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET\t/x HTTP/1.1" 200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET  /x HTTP/1.1" 200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1 extra" 200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-"  "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1"  200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 - "-" ""',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "a\nb" "c\nd"\n',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "" 200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] " GET /x" 200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /x HTTP/1.1" 200 5 "-" "a\u0001b"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00] "GET /x HTTP/1.1" 200 5 "-" "a"',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400]"GET /x HTTP/1.1" 200 5 "-" "a"',
    "", '"', '""""""',
    '1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "G /x H" 2 - "" "" ',
]


def test_tricky_lines(spark):
    log = {r.line_no: r for r in parse_access_log(lines_df(spark, TRICKY)).collect()}
    assert log[1].is_valid and log[1].ip == 'a"b'
    assert log[2].is_valid and log[2].utc_offset == '+04"00'
    assert log[3].is_valid and log[3].user_agent == 'a "b" c'
    assert not log[4].is_valid
    assert log[5].is_valid and log[5].method == "GET\t/x" and log[5].path is None
    assert [i for i in range(6, 10) if log[i].is_valid] == []
    assert log[10].is_valid and log[10].bytes is None and log[10].user_agent == ""
    assert log[11].is_valid and log[11].referer == "a\nb" and log[11].user_agent == "c\nd"
    assert not log[12].is_valid and not log[13].is_valid
    assert log[14].is_valid and log[14].user_agent == "a\u0001b"
    assert not log[15].is_valid and not log[16].is_valid
    assert [log[i].is_valid for i in (17, 18, 19)] == [False, False, False]
    assert log[20].is_valid and log[20].status == 2 and log[20].path == "/x"


def test_ingest_job_outputs(spark, scratch):
    import glob

    import pytest

    from logweave.plans import access

    data = f"{scratch}/data"
    lines_df(spark, SAMPLE + ODD).coalesce(1).write.parquet(f"{data}/access_lines.parquet")
    paths = access.ingest_access_log(spark, data, f"{scratch}/out")
    table = spark.read.parquet(paths["table"])
    assert table.count() == len(SAMPLE + ODD)
    assert glob.glob(f"{paths['table']}/file_day=2015-10-21")
    quarantine = spark.read.parquet(paths["quarantine"])
    assert quarantine.count() == table.filter("not is_valid").count() > 0
    with pytest.raises(Exception):
        access.ingest_access_log(spark, data, f"{scratch}/out2", fail_on_invalid=True)
