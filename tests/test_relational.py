"""Shared relational building blocks and small column functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.functions.arrays import array_field, canonical_pair
from logweave.functions.text import compose_key, flag_contains, split_field, strip_prefix
from logweave.operators import relational as R
from logweave.sources.delimited import inline_table, parse_delimited

PEOPLE = "name string, age bigint, height bigint"


def test_filters(spark):
    people = inline_table(spark, [("ann", 2, 90), ("bob", 5, 110)], PEOPLE)
    assert [r.name for r in R.filter_compare(people, "age > 3").collect()] == ["bob"]
    assert [r.name for r in R.filter_compare(people, F.col("age") == 2).collect()] == ["ann"]
    assert [r.name for r in R.filter_in(people, "age", [1, 2, 3]).collect()] == ["ann"]
    paths = inline_table(spark, [("/idea",), ("/ID5",), ("/id7",), (None,)], "path string")
    assert sorted(r.path for r in R.filter_prefix(paths, "path", "/id").collect()) == ["/id7", "/idea"]
    assert R.filter_null(paths, "path").count() == 1


def test_joins_agree(spark):
    a = inline_table(spark, [("x", 1), ("y", 1), ("z", 2)], "ip string, d long")
    b = inline_table(spark, [("x", 0), ("w", 0)], "ip string, e long")
    outer = R.filter_null(R.left_join(a, b, "ip"), "e").select("ip")
    anti = R.anti_join(a, b, "ip").select("ip")
    assert sorted(outer.collect()) == sorted(anti.collect()) == sorted(a.select("ip").subtract(b.select("ip")).collect())
    assert [r.ip for r in R.semi_join(a, b, "ip").collect()] == ["x"]


def test_aggregates(spark):
    df = inline_table(spark, [("a", 1, "p"), ("a", 2, "p"), ("b", None, "q"), ("c", 3, "p")], "k string, v long, t string")
    assert dict(tuple(r) for r in R.count_by(df, ["k"]).collect()) == {"a": 2, "b": 1, "c": 1}
    assert dict(tuple(r) for r in R.sum_by(df, ["k"], "v").collect()) == {"a": 3, "b": 0, "c": 3}
    assert dict(tuple(r) for r in R.count_if_by(df, ["k"], F.col("v") > 1).collect()) == {"a": 1, "b": 0, "c": 1}
    assert R.count_rows(df).first()[0] == 4
    assert R.count_distinct_keys(df, ["t"]).first()[0] == 2
    assert R.distinct_rows(df, ["k", "t"]).count() == 3
    hist = {r.k: dict(r.histogram) for r in R.histogram_by(df, "k", "t").collect()}
    assert hist == {"a": {"p": 2}, "b": {"q": 1}, "c": {"p": 1}}


def test_share_and_sorts(spark):
    df = inline_table(spark, [("a", 1), ("b", 3), ("c", 4)], "k string, n long")
    shares = {r.k: r.share for r in R.share_of_total(df, "n").collect()}
    assert shares == {"a": 0.125, "b": 0.375, "c": 0.5} and sum(shares.values()) == 1
    assert [r.k for r in R.sort_rows(df, "n", ascending=False).collect()] == ["c", "b", "a"]
    assert [r.k for r in R.top_k(df, "n", ["k"], 2).collect()] == ["c", "b"]
    parts = R.sort_in_partitions(df, "k", 2).rdd.glom().collect()
    assert all([r.k for r in p] == sorted(r.k for r in p) for p in parts)


def test_column_functions(spark):
    row = inline_table(spark, [("a:b:c", "www.x.example", [(1, 0), (5, 2)], 3, 9)],
                       "s string, h string, f array<struct<id:bigint,mask:bigint>>, x bigint, y bigint").select(
        split_field("s", ":", 1).alias("second"), split_field("s", ":", 5).alias("missing"),
        strip_prefix("h", "www.").alias("host"), compose_key(":", "s", "h").alias("key"),
        flag_contains("s", "b").alias("flag"), array_field("f", "id").alias("ids"),
        canonical_pair("x", "y").alias("pair")).first()
    assert (row.second, row.missing, row.host, row.key, row.flag, row.ids) == (
        "b", None, "x.example", "a:b:c:www.x.example", 1, [1, 5])
    assert tuple(row.pair) == (9, 3)


def test_parse_delimited(spark):
    lines = inline_table(spark, [("a 5 x",), ("b -3",), ("c 1.5 y z",)], "line string")
    got = [tuple(r) for r in parse_delimited(lines, "name string, n bigint, tag string").collect()]
    assert got == [("a", 5, "x"), ("b", -3, None), ("c", None, "y")]
