"""Triangles of the friend graph: how closely a user's friends know one another.

Every edge is directed from the end with fewer friends to the other.  However many friends a user
has, few of these edges leave it (at most the square root of twice all edges), so the pairs of
friends that have to be checked stay few even for a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.graph import pair_tasks, stored


def friend_triangles(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, friends, triangles, clustering`` for every user, listed or listing.

    Users are joined if either lists the other.  ``clustering`` is the share of pairs of a user's
    friends that are joined, null with fewer than two friends.
    """
    joined = stored(edges.where("owner <> friend").select(F.least("owner", "friend").alias("a"), F.greatest("owner", "friend").alias("b")).distinct())
    ends = joined.select(F.explode(F.array("a", "b")).alias("user_id"))
    friends = stored(ends.groupBy("user_id").agg(F.count("*").alias("friends")))
    for end in ("a", "b"):
        joined = joined.join(friends.select(F.col("user_id").alias(end), F.col("friends").alias(f"{end}_friends")), end)
    order = [F.struct(f"{end}_friends", end) for end in ("a", "b")]
    leaving = stored(joined.select(F.when(order[0] < order[1], F.col("a")).otherwise(F.col("b")).alias("few"),
                                   F.when(order[0] < order[1], F.col("b")).otherwise(F.col("a")).alias("many")))
    # The join makes far more rows than it reads, so its tasks are set by the pairs it makes.
    n = F.col("count")
    tasks = pair_tasks(edges, leaving.groupBy("few").count().agg(F.sum(n * (n - 1) / 2)).first()[0] or 0)
    first = leaving.select("few", F.col("many").alias("a")).repartition(tasks, "few")
    second = leaving.select("few", F.col("many").alias("b")).repartition(tasks, "few")
    closed = first.join(second, "few").where("a < b").join(joined.select("a", "b"), ["a", "b"])
    triangles = closed.select(F.explode(F.array("few", "a", "b")).alias("user_id")).groupBy("user_id").agg(F.count("*").alias("triangles"))
    users = lists.select("user_id").unionByName(edges.select(F.col("friend").alias("user_id"))).distinct()
    n = F.col("friends")
    return (users.join(friends, "user_id", "left").join(triangles, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("friends", "triangles")])
            .withColumn("clustering", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2))))
