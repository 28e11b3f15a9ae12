"""Triangles among friends, with a hub that all others know."""

from itertools import combinations

from logweave.operators.triangles import friend_triangles


def test_a_hub_of_many_friends(spark):
    n = 200_000
    edges = spark.range(1, n + 1).selectExpr("0L AS owner", "id AS friend").unionByName(spark.range(1, n).selectExpr("id AS owner", "id + 1 AS friend"))
    got = friend_triangles(edges.selectExpr("owner AS user_id"), edges)
    assert got.where("user_id = 0").first()[1:] == (n, n - 1, (n - 1) / (n * (n - 1) / 2))
    assert {tuple(r) for r in got.where("user_id <> 0").groupBy("friends", "triangles").count().collect()} == {(2, 1, 2), (3, 2, n - 2)}


def test_odd_lists(spark):
    pairs = [(1, 2), (2, 1), (1, 1), (2, 3), (3, 1), (3, 4), (5, 5)]
    edges = spark.createDataFrame(pairs, "owner long, friend long")
    lists = spark.createDataFrame([(1,), (2,), (9,), (9,)], "user_id long")
    joined = {frozenset(p) for p in pairs if p[0] != p[1]}
    expected = {}
    for user in (1, 2, 3, 4, 5, 9):
        friends = [f for f in range(10) if frozenset((user, f)) in joined]
        n = sum(frozenset(p) in joined for p in combinations(friends, 2))
        expected[user] = (len(friends), n, n / (len(friends) * (len(friends) - 1) / 2) if len(friends) > 1 else None)
    assert {r[0]: tuple(r)[1:] for r in friend_triangles(lists, edges).collect()} == expected
    assert friend_triangles(lists.limit(0), edges.limit(0)).count() == 0
