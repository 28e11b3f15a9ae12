"""Friend suggestions and influence on small graphs, against direct computation."""

from __future__ import annotations

import numpy as np

from logweave.operators import graph
from logweave.sources.graph import friend_edges, friend_lists
from tests.conftest import lines_df


def lists_of(spark, graph_lists):
    lines = [f"{owner}\t{{{','.join(f'({f},1)' for f in friends)}}}" for owner, friends in graph_lists]
    return friend_lists(lines_df(spark, lines, "graph/0", "graph_file"))


def solved(edges, nodes, damping=0.85):
    at = {v: i for i, v in enumerate(nodes)}
    out = {v: {b for a, b in edges if a == v and a != b} for v in nodes}
    step = np.zeros((len(nodes), len(nodes)))
    for v, friends in out.items():
        for target in friends or nodes:
            step[at[target], at[v]] = 1 / len(friends or nodes)
    x = np.linalg.solve(np.eye(len(nodes)) - damping * step, np.full(len(nodes), (1 - damping) / len(nodes)))
    return {v: x[at[v]] for v in nodes}


def test_influence_solves_the_equation(spark):
    rng = np.random.default_rng(5)
    made = [(int(o), sorted({int(f) for f in rng.integers(0, 60, 6)})) for o in rng.integers(0, 40, 30)]
    made += [(70, []), (71, [71]), (72, list(range(60)))]  # no friends, only itself, a hub
    lists = lists_of(spark, made)
    got = {r.user_id: r.influence for r in graph.friend_influence(lists, friend_edges(lists)).collect()}
    edges = {(o, f) for o, friends in made for f in friends}
    expected = solved(edges, sorted({o for o, _ in made} | {f for _, f in edges}))
    assert got.keys() == expected.keys()
    assert all(abs(got[v] / expected[v] - 1) < 1e-3 for v in expected)


def test_influence_in_a_cycle_with_a_tail(spark):
    lists = lists_of(spark, [(i, [i + 1]) for i in range(30)] + [(30, [29])])
    got = {r.user_id: r.influence for r in graph.friend_influence(lists, friend_edges(lists)).collect()}
    expected = solved({(i, i + 1) for i in range(30)} | {(30, 29)}, list(range(31)))
    assert all(abs(got[v] / expected[v] - 1) < 1e-3 for v in expected)


def test_empty_graph_has_no_influence(spark):
    lists = lists_of(spark, [])
    assert graph.friend_influence(lists, friend_edges(lists)).collect() == []


def test_suggestions_leave_out_known_friends(spark):
    lists = lists_of(spark, [(1, [2, 3, 1]), (2, [4, 5, 1]), (3, [4, 2]), (9, [10])])
    got = [tuple(r) for r in graph.friend_suggestions(friend_edges(lists), 2).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 4, 2), (1, 2, 5, 1), (2, 1, 3, 1), (3, 1, 1, 1), (3, 2, 5, 1)]


def test_paths_over_a_hub_are_complete_with_small_blocks(spark):
    lists = lists_of(spark, [(0, range(100, 140))] + [(i, [0]) for i in range(1, 30)])
    paths = graph._friends_of_friends(friend_edges(lists), block_size=7).collect()
    assert sorted(tuple(r) for r in paths) == [(i, c) for i in range(1, 30) for c in range(100, 140)]
