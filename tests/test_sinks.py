"""Round trips for the writers."""

from __future__ import annotations

import glob
import os

from logweave.sinks import materialize_table, write_delimited, write_result, write_sorted_text


def test_write_delimited_files(spark, scratch):
    df = spark.createDataFrame([(f"k{i % 37}", i) for i in range(500)], "key string, v long") \
        .groupBy("key").count()
    path = f"{scratch}/tsv"
    write_delimited(df, path, "key", 8)
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    assert 0 < len(files) <= 8
    seen = {}
    for f in files:
        keys = [line.split("\t")[0] for line in open(f, encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys)
        for k in keys:
            assert k not in seen
            seen[k] = f
    assert len(seen) == 37


def test_write_sorted_text_order(spark, scratch):
    words = ["b", "a", "B", "é", "aa", "Z", "_"]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    path = f"{scratch}/sorted"
    write_sorted_text(df, path, "word")
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        lines += open(f, encoding="utf-8").read().splitlines()
    got = [line.split("\t")[0] for line in lines]
    assert got == sorted(words, key=lambda w: w.encode("utf-8"))


def test_write_result_replaces(spark, scratch):
    path = f"{scratch}/res"
    write_result(spark.range(3), path)
    write_result(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2


def test_materialize_table(spark, scratch):
    name = materialize_table(spark, spark.range(4), "logweave_test_db", "t", f"{scratch}/db")
    assert spark.table(name).count() == 4
    name = materialize_table(spark, spark.range(2), "logweave_test_db", "t", f"{scratch}/db")
    assert spark.table(name).count() == 2
