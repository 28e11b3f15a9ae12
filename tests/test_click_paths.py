"""Frequent click paths against all series of pages in each visitor's history."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from logweave.operators.click_paths import frequent_click_paths
from logweave.plans import access
from tests.oracle import duckdb_rows, oracle_sql

START = datetime(2025, 11, 3, 23, 59, 50)


def test_paths_of_any_length(spark):
    rng = random.Random(5)
    rows = [(f"ip{i % 12}", START + timedelta(seconds=rng.choice([0, 1, 2, 4000])), rng.choice("ab"), i, rng.choice(["/", "/", "/x", "/y?a=1", None])) for i in range(95)]
    histories = {}
    for ip, *_, path in sorted(rows):
        if path:
            histories.setdefault(ip, []).append(path)
    counts = Counter(p for h in histories.values() for p in {c for n in range(1, len(h) + 1) for c in combinations(h, n)})
    got = frequent_click_paths(spark.createDataFrame(rows, "ip string, ts timestamp_ntz, log_file string, line_no long, path string"), 3, 0.35)
    least = max(3, 0.35 * len(histories))
    assert {tuple(r["pages"]): (r["visitors"], r["share"]) for r in got.collect()} == {p: (n, n / len(histories)) for p, n in counts.items() if n >= least}
    assert max(len(r["pages"]) for r in got.collect()) > 3


def test_a_whole_log_against_mllib(spark, data_root):
    folder = f"{data_root}/sf0.001"
    log = duckdb_rows(folder, oracle_sql("access_log_ingest"))
    hits = [(r[2], r[5], r[0], r[1], r[8]) for r in log if r[13] and r[8] is not None]
    visits = spark.createDataFrame(hits, "ip string, ts timestamp, log_file string, line_no long, path string")
    history = F.transform(F.array_sort(F.collect_list(F.struct("ts", "log_file", "line_no", "path"))), lambda h: F.array(h["path"]))
    sequences = visits.groupBy("ip").agg(history.alias("sequence"))
    least, total = max(5, 0.2 * sequences.count()), sequences.count()
    found = PrefixSpan(minSupport=least / total, maxPatternLength=50).findFrequentSequentialPatterns(sequences)
    expected = {tuple(p[0] for p in r["sequence"]): r["freq"] for r in found.collect()}
    got = access.frequent_click_paths(spark, folder, least_share=0.2)
    assert {tuple(r["pages"]): r["visitors"] for r in got.collect()} == expected and len(expected) > 5


def test_hits_are_worked_out_once(spark):
    made = spark.sparkContext.accumulator(0)

    def page(n):
        made.add(1)
        return f"/{n % 3}"

    hits = spark.range(60).select(
        F.concat(F.lit("ip"), F.col("id") % 6).alias("ip"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts"), F.lit("log").alias("log_file"),
        F.col("id").alias("line_no"), F.udf(page, "string").asNondeterministic()("id").alias("path"))
    assert frequent_click_paths(hits, 1, 0.9).isEmpty()
    assert made.value == 60
