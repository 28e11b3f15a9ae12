"""The captures here are made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logweave.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, kind string, url string, captured timestamp, headers array<struct<name:string,value:string>>, body string, site string"
START = datetime(2025, 1, 1)


def record(i, kind, url, hours, body=None, **headers):
    time = None if hours is None else START + timedelta(hours=hours)
    return i, kind, url, time, [(k.replace("_", "-"), v) for k, v in headers.items()], body, "own"


def resolved(spark, rows):
    return {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_latest_earlier_response_and_merged_headers(spark):
    got = resolved(spark, [
        record(1, "response", "http://a.example/x", 0, "old", ETag='"1"', Content_Length="3", Cache_Control="no-store"),
        record(2, "response", "https://A.example:443/x#top", 50, "new", ETag='"2"', Content_Length="3", Cache_Control="no-store"),
        record(3, "response", "http://a.example/x", 90, "late", ETag='"3"'),
        record(4, "revisit", "http://a.example/x", 80, ETag='W/"2"', Content_Length="0", cache_control="max-age=5", Connection="X-Hop", X_Hop="1"),
        record(5, "revisit", "http://a.example/x", 10, ETag='"1"'),
        record(6, "revisit", "http://a.example/x", 95, ETag='"1"'),
    ])
    assert (got[4]["source_id"], got[4]["matched"], got[4]["body"]) == (2, "etag", "new")
    assert {h["name"]: h["value"] for h in got[4]["headers"]} == {"ETag": 'W/"2"', "Content-Length": "3", "cache-control": "max-age=5"}
    assert got[5]["body"] == "old"
    assert (got[6]["source_id"], got[6]["matched"], got[6]["body"]) == (None, "mismatch", None)


def test_odd_records(spark):
    rows = [
        record(1, "response", "http://a.example/", 5, "page", Last_Modified="Mon"),
        record(2, "revisit", "http://a.example", 5),
        record(0, "revisit", "http://a.example", 5),
        record(3, "revisit", "http://a.example", 6, Last_Modified="Mon"),
        record(4, "revisit", None, 6),
        record(5, "revisit", "http://a.example", None),
        record(3, "revisit", "http://a.example", 6, Last_Modified="Mon"),
    ]
    rows.append((6, "revisit", "http://a.example/", START + timedelta(hours=7), None, None, "own"))
    got = resolved(spark, rows)
    assert {i: r["matched"] for i, r in got.items()} == {0: "missing", 2: "none", 3: "last-modified", 4: "missing", 5: "missing", 6: "none"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    urls = ["HTTP://u:p@A.Example:80/B?q=1#f", "//a.example/B?q=1", "https://a.example:8080", " http://a.example?x "]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in rows] == ["a.example/B?q=1", "a.example/B?q=1", "a.example:8080/", "a.example/?x"]
