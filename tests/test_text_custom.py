"""Word count, duplicate audit and user-supplied logic."""

from __future__ import annotations

import pandas as pd

from logweave.operators.audit import duplicate_audit
from logweave.operators.custom import flat_map_rows, map_rows, reduce_groups, script_command, script_transform
from logweave.operators.text import word_count
from logweave.plans.custom import custom_row_functions
from tests.conftest import lines_df


def test_word_count_tokens(spark):
    df = spark.createDataFrame([("a\tb a",), ("",), ("A a,",), ("x y z",)], "line string")
    got = dict(tuple(r) for r in word_count(df).collect())
    assert got == {"a": 2, "b": 1, "A": 1, "a,": 1, "x y": 1, "z": 1}


def test_duplicate_audit(spark):
    df = spark.createDataFrame([("d:a",), ("d:b",), ("d:a",)], "line string")
    assert tuple(duplicate_audit(df).first()) == (3, 2)
    empty = spark.createDataFrame([], "line string")
    assert tuple(duplicate_audit(empty).first()) == (0, 0)


def test_script_transform_matches_word_count(spark):
    df = spark.createDataFrame([("a\tb a",), ("",), ("A a,",), ("b b b",)], "line string")
    out = script_transform(df, "line", script_command(spark, "word_mapper.py"),
                           script_command(spark, "word_reducer.py"), value_type="BIGINT")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in word_count(df).collect())


def test_map_and_flat_map(spark):
    df = spark.range(5).selectExpr("id", "cast(id as string) as s")
    doubled = map_rows(df, lambda p: pd.DataFrame({"id": p["id"] * 2}), "id long")
    assert sorted(r.id for r in doubled.collect()) == [0, 2, 4, 6, 8]
    fanned = flat_map_rows(df, lambda p: p.loc[p.index.repeat(p["id"])][["id"]], "id long")
    assert fanned.count() == 0 + 1 + 2 + 3 + 4


def test_row_functions_without_any_query_string(spark, scratch):
    lines = ['1.2.3.4 - - [03/Nov/2025:10:00:00 +0400] "GET /%s HTTP/1.1" 200 5 "-" "-"' % p for p in ("a", "b")]
    folder = {"plain": lines, "mixed": [*lines, lines[0].replace("/a", "/a?x=1&y&x=2&&=3")]}
    found = {}
    for name, some in folder.items():
        lines_df(spark, some).write.parquet(f"{scratch}/{name}/access_lines.parquet")
        found[name] = {tuple(r) for r in custom_row_functions(spark, f"{scratch}/{name}").collect()}
    assert found == {"plain": set(), "mixed": {("/a", "x", 2), ("/a", "y", 1)}}


def test_a_combiner_runs_before_the_shuffle(spark):
    df = spark.createDataFrame([("a b a",)] * 50 + [("c",)], "line string").repartition(4)
    reducer = script_command(spark, "word_reducer.py")
    out = script_transform(df, "line", script_command(spark, "word_mapper.py"), reducer, value_type="BIGINT", combiner=reducer)
    assert sorted(tuple(r) for r in out.collect()) == [("a", 100), ("b", 50), ("c", 1)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("word_reducer.py") > 1 and plan.rindex("word_reducer.py") > plan.index("Exchange")


def _fold(p: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"k": [p["k"].iloc[0]], "n": [len(p)], "total": [int(p["v"].sum())]})


def _combine(p: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"k": [p["k"].iloc[0]], "n": [int(p["n"].sum())], "total": [int(p["total"].sum())]})


def test_reduce_groups_with_hot_key(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", 1), ("cold", 2)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(6)
    schema = "k string, n long, total long"
    whole = {r.k: (r.n, r.total) for r in reduce_groups(df, ["k"], _fold, schema).collect()}
    staged = {r.k: (r.n, r.total) for r in reduce_groups(df, ["k"], _fold, schema, combine=_combine).collect()}
    assert whole == staged == {"hot": (3000, sum(range(3000))), "cold": (2, 3)}


def _fold_many(p: pd.DataFrame) -> pd.DataFrame:
    out = p.groupby("k", sort=False, dropna=False).agg(n=("v", "size"), total=("v", "sum")).reset_index()
    return out.astype({"n": "int64", "total": "int64"})


def test_reduce_groups_vectorized_fold(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", 1), ("cold", 2)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(6)
    got = {r.k: (r.n, r.total) for r in reduce_groups(
        df, ["k"], _fold_many, "k string, n long, total long", combine=_combine,
        fold_handles_many_keys=True).collect()}
    assert got == {"hot": (3000, sum(range(3000))), "cold": (2, 3)}


def _combine_many(p: pd.DataFrame) -> pd.DataFrame:
    out = p.groupby("k", sort=False, dropna=False).agg(n=("n", "sum"), total=("total", "sum")).reset_index()
    return out.astype({"n": "int64", "total": "int64"})


def test_reduce_groups_streaming_combine(spark):
    rows = [("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(500)] + [(None, 5), (None, 6)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    got = {r.k: (r.n, r.total) for r in reduce_groups(
        df, ["k"], _fold_many, "k string, n long, total long", combine=_combine_many,
        fold_handles_many_keys=True, combine_handles_many_keys=True).collect()}
    want = {"hot": (3000, sum(range(3000))), None: (2, 11), **{f"k{i}": (1, i) for i in range(500)}}
    assert got == want


def test_client_fold_matches_native_aggregate(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from logweave.plans.custom import custom_group_fold
    from logweave.sources.access_log import access_log
    from logweave.sources.tables import read_table

    d = os.path.join(data_root, "sf0.001")
    got = {r.ip: tuple(r)[1:] for r in custom_group_fold(spark, d).collect()}
    log = access_log(read_table(spark, d, "access_lines")).filter("is_valid")
    want = {r.ip: tuple(r)[1:] for r in log.groupBy("ip").agg(
        F.count(F.lit(1)), F.sum(F.coalesce("bytes", F.lit(0))),
        F.count_if(F.col("status").between(400, 599)), F.min("ts"), F.max("ts")).collect()}
    assert got == want
