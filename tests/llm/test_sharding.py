import zlib
from collections import Counter, defaultdict

from logweave.llm.sharding import interleave, mixture_shards

SCHEMA = "doc_id long, text string, source string, place string, size string"


def test_shards_are_even_and_keep_the_mixture(spark):
    rows = [(i, f"t{i}", "hot" if i % 3 else f"s{i % 4}" if i % 6 else None, "own", "own") for i in range(1003)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = interleave(docs, 8, seed=3, carried=("source",), range_rows=50).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        mixture[r["source"]][r["shard"]] += 1
    assert sorted(r["doc_id"] for r in got) == list(range(1003))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {125, 126}
    assert all(max(c[k] for k in range(8)) - min(c[k] for k in range(8)) <= 2 for c in mixture.values())
    again = interleave(docs.repartition(5), 8, seed=3, carried=("source",), range_rows=1000).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    other = interleave(docs, 8, seed=4, carried=("source",)).collect()
    assert sorted(map(str, got)) != sorted(map(str, other))


def test_sizes_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "", ""), (1, "é", "a", "", ""), (1, "é", "a", "", ""), (2, "", "a", "", "")], SCHEMA)
    got = mixture_shards(docs, 2).collect()
    checksum = zlib.crc32("é".encode())
    assert sorted((r["size"], r["text_crc32"] or 0) for r in got) == [(1, 0), (1, 0), (3, checksum), (3, checksum)]
    assert Counter(r["shard"] for r in got) == {0: 2, 1: 2}
    assert mixture_shards(docs.limit(0)).count() == 0


def test_many_small_sources_spread_over_all_shards(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id < 3000, 'large', concat('s', id)) AS source")
    got = interleave(docs, 8, carried=("source",)).where("source <> 'large'").groupBy("shard").count().collect()
    assert len(got) == 8 and all(80 < r["count"] < 170 for r in got)
