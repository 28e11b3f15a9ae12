"""Friend-graph parsing and analytics, checked against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from logweave.operators import graph
from logweave.sources.graph import friend_edges, friend_lists, parse_adjacency

LINES = [
    "1\t{(2,0),(3,64),(10,0)}",
    "4\t{(2,0),(3,0)}",
    "5\t{(10,0),(3,1024)}",
    "6\t{(2,0)}",
    "7\t{}",
]


def _lines(spark, lines):
    return spark.createDataFrame([("social_graph/part-v000", i + 1, s) for i, s in enumerate(lines)],
                                 "graph_file string, line_no bigint, line string")


def test_top_pairs_fixture(spark):
    edges = friend_edges(friend_lists(_lines(spark, LINES)))
    got = [tuple(r) for r in graph.top_mutual_friend_pairs(edges).collect()]
    assert got == [(3, 2, 2), (10, 3, 2), (10, 2, 1)]


def test_parse_rules(spark):
    lines = ["1\t{(2,0), (3,5)}", "2\t{(2,0),(2,0)}", "3\t{(1,0)", "", "x\t{}",
             "4\t{(99999999999999999999,0)}", "5\t{}", "6 {(1,0)}", "7\t{(1,0)} "]
    parsed = {r.line_no: r for r in parse_adjacency(_lines(spark, lines)).collect()}
    assert parsed[1].is_valid and [tuple(f) for f in parsed[1].friends] == [(2, 0), (3, 5)]
    assert parsed[2].is_valid and len(parsed[2].friends) == 2
    assert parsed[7].is_valid and parsed[7].friends == []
    assert [i for i, r in parsed.items() if not r.is_valid] == [3, 4, 5, 6, 8, 9]


def _random_lists(n_owners=40, n_ids=60, hub=300, seed=3):
    rnd = random.Random(seed)
    lines = []
    for owner in range(1, n_owners + 1):
        k = hub if owner == 1 else rnd.randint(0, 12)
        ids = [rnd.randint(1, n_ids if owner != 1 else 400) for _ in range(k)]
        lines.append(f"{owner}\t{{" + ",".join(f"({i},{rnd.choice([0, 0, 64])})" for i in ids) + "}")
    lines.append(f"2\t{{(1,0),(2,0),({n_ids + 1},0)}}")  # owner on a second line, listing itself
    return lines


def _brute_pairs(lines):
    sets = {}
    for line in lines:
        owner, bag = line.split("\t")
        ids = [int(i) for i in re.findall(r"\((-?\d+),-?\d+\)", bag)]
        sets.setdefault(int(owner), set()).update(ids)
    c = Counter()
    for s in sets.values():
        for a, b in itertools.combinations(sorted(s), 2):
            c[(b, a)] += 1
    return c, sets


def test_blocked_pairs_match_brute_force(spark):
    lines = _random_lists()
    expected, sets = _brute_pairs(lines)
    edges = friend_edges(friend_lists(_lines(spark, lines)))
    for block in (7, 512):
        got = {(a, b): m for a, b, m in graph.pair_counts(edges, block_size=block).collect()}
        assert got == dict(expected)
    assert sum(expected.values()) == sum(len(s) * (len(s) - 1) // 2 for s in sets.values())
    top = [tuple(r) for r in graph.top_mutual_friend_pairs(edges, k=5, block_size=7).collect()]
    want = sorted(((a, b, m) for (a, b), m in expected.items()), key=lambda t: (-t[2], t[0], t[1]))[:5]
    assert top == want


def test_pairs_of_popular_ids_are_counted_in_parts(spark, monkeypatch):
    lines = _random_lists()
    expected, _ = _brute_pairs(lines)
    edges = friend_edges(friend_lists(_lines(spark, lines)))
    suggested = sorted(map(tuple, graph.friend_suggestions(edges).collect()))
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 40)
    assert {(a, b): m for a, b, m in graph.pair_counts(edges, block_size=7).collect()} == dict(expected)
    assert sorted(map(tuple, graph.friend_suggestions(edges).collect())) == suggested


def test_no_shuffle_carries_single_pairs(spark):
    edges = friend_edges(friend_lists(_lines(spark, _random_lists())))
    for found in (graph.pair_counts(edges), graph.friend_suggestions(edges)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
        assert keys and not [k for k in keys if re.search(r"(id_hi|owner|user_id)#\d+L, (id_lo|friend|friend_id)#", k)]


def test_not_friends_and_degrees(spark):
    lines = _random_lists()
    expected, sets = _brute_pairs(lines)
    lists = friend_lists(_lines(spark, lines))
    edges = friend_edges(lists)
    friends = {(max(o, f), min(o, f)) for o, s in sets.items() for f in s if f != o}
    got = {(a, b) for a, b, _ in graph.mutual_pairs_not_friends(edges, block_size=7).collect()}
    assert got == {p for p, m in expected.items() if m >= 2 and p not in friends}
    degrees = Counter(len(s - {o}) for o, s in sets.items())
    assert dict(tuple(r) for r in graph.friend_degree_distribution(lists).collect()) == dict(degrees)


def test_asymmetry(spark):
    lines = ["1\t{(2,0),(3,0),(1,0)}", "2\t{(1,0)}", "3\t{}", "4\t{(9,0),(1,0)}"]
    lists = friend_lists(_lines(spark, lines))
    row = graph.friend_graph_asymmetry(lists, friend_edges(lists)).first()
    assert tuple(row) == (5, 2, 1, 2)


def test_components_match_union_find(spark, tmp_path):
    rnd = random.Random(11)
    lines = []
    for owner in range(1, 80):
        ids = [rnd.randint(1, 200) for _ in range(rnd.randint(0, 2))]
        lines.append(f"{owner}\t{{" + ",".join(f"({i},0)" for i in ids) + "}")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for line in lines:
        owner, bag = line.split("\t")
        find(int(owner))
        for i in re.findall(r"\((-?\d+),-?\d+\)", bag):
            ra, rb = find(int(owner)), find(int(i))
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want = {x: min(ms) for ms in members.values() for x in ms}
    lists = friend_lists(_lines(spark, lines))
    got = dict(tuple(r) for r in graph.friend_components(lists, friend_edges(lists)).collect())
    assert got == want


def test_mask_histogram(spark):
    lists = friend_lists(_lines(spark, LINES))
    assert dict(tuple(r) for r in graph.friend_mask_histogram(lists).collect()) == {0: 6, 64: 1, 1024: 1}


def test_sampled_pairs_with_whole_sample_are_exact(spark):
    edges = friend_edges(friend_lists(_lines(spark, _random_lists())))
    exact = [tuple(r) for r in graph.top_mutual_friend_pairs(edges, k=5, block_size=7).collect()]
    est = graph.approx_top_mutual_pairs(edges, fraction=1.0, k=5, block_size=7).collect()
    assert [(r.id_hi, r.id_lo, r.mutual) for r in est] == exact
    assert all(r.mutual_est == r.mutual for r in est)


def test_graph_ingest_job_quarantine(spark, scratch):
    from logweave.plans import graph as graph_jobs

    data = f"{scratch}/data"
    _lines(spark, LINES + ["3\t{(1,0)", "junk"]).coalesce(1).write.parquet(f"{data}/friend_lines.parquet")
    paths = graph_jobs.ingest_friend_graph(spark, data, f"{scratch}/out")
    assert spark.read.parquet(paths["table"]).count() == len(LINES)
    bad = sorted(r.line for r in spark.read.parquet(paths["quarantine"]).collect())
    assert bad == ["3\t{(1,0)", "junk"]


def test_a_task_takes_a_stretch_of_the_ids(spark):
    place = F.pmod(F.xxhash64("x"), F.lit(1 << 31))
    rows = spark.range(500).select(F.col("id").alias("x"), F.array("id").alias("ids"), F.lit(1).cast("bigint").alias("parts"))
    tasks = graph._opened(rows, "x", 8).groupBy(F.spark_partition_id()).agg(F.min(place).alias("a"), F.max(place).alias("z")).orderBy("a").collect()
    assert len(tasks) == 8 and all(one["z"] < other["a"] for one, other in zip(tasks, tasks[1:]))
