"""Friend-graph analytics over parsed adjacency lists.

``edges`` is the distinct (owner, friend) table of
:func:`logweave.sources.graph.friend_edges`: each owner's merged friend set.

Mutual-friend counting enumerates, for every owner, the pairs of ids in its
set.  A hub's set is cut into blocks of at most ``block_size`` ids and the
pairs are produced per (owner, block, block) unit, so a hub's quadratic work
is spread over many tasks instead of one.  Few pairs repeat within a task, so
they are not counted before the shuffle: they travel as one id with an array of
its partners, which takes a fraction of the bytes of a row for every pair.  Ids next to
each other in the order of all lists go to the same task: they bring it the same partners,
which compression then stores once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.relational import top_k, top_k_per_group
from logweave.session import ensure_checkpoint_dir

DEFAULT_BLOCK_SIZE = 512
# Pairs produced per task of the pair-generating join.
PAIRS_PER_TASK = 2_000_000
# More tasks than this only add scheduling work; each then takes more pairs.
MAX_PAIR_TASKS = 20_000
PLACE_BITS = 31


def pair_tasks(edges: DataFrame, total: int) -> int:
    """Tasks for a join that emits ``total`` pairs."""
    least = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, min(MAX_PAIR_TASKS, int(total // PAIRS_PER_TASK) + 1))


def _place(key: str) -> Column:
    """The place of an id in the order that all lists share."""
    return F.pmod(F.xxhash64(key), F.lit(1 << PLACE_BITS))


def _opened(stripes: DataFrame, key: str, tasks: int) -> DataFrame:
    """``key, part, id`` for every id in the arrays ``ids`` of ``stripes``, opened after the shuffle.

    All rows of a key meet in one task, unless ``parts`` is above 1: then its ids are dealt out to
    that many parts by their hash.  Rows equal in all three columns are in one task in any case.
    A task takes a stretch of the keys in the order of their places, and ``part`` is its number.
    """
    own = F.filter("ids", lambda x: F.pmod(F.xxhash64(x), F.col("parts")) == F.col("part"))
    dealt = stripes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).withColumn(
        "ids", F.when(F.col("parts") == 1, F.col("ids")).otherwise(own))
    stretch = F.shiftright(_place(key) * F.lit(tasks), PLACE_BITS)
    return (dealt.filter(F.size("ids") > 0).drop("parts").withColumn("part", F.pmod(stretch + F.col("part"), F.lit(tasks)).cast("int"))
            .repartitionById(tasks, "part").withColumn("id", F.explode("ids")).drop("ids"))


def _parts(rows: str) -> Column:
    """Parts for a key that comes with so many ids."""
    return F.greatest(F.lit(1), F.ceil(F.col(rows) / F.lit(PAIRS_PER_TASK))).cast("bigint")


def pair_counts(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Mutual count of every unordered pair that shares at least one owner.

    The join that produces the pairs is sized by the exact number of pairs it
    will emit (sum of d(d-1)/2 over owners), not by its input: its output is
    many times larger than its input, and sizing by input would let adaptive
    execution pack the whole pair explosion into a few tasks.

    Ids are in one order for all owners, by hash, and blocks are ranges of it;
    each pair is held by the later of its ids.
    """
    edges = stored(edges)
    deg = stored(edges.groupBy("owner").agg(F.count(F.lit(1)).alias("_d")).filter(F.col("_d") >= 2))
    total = deg.agg(F.sum(F.col("_d") * (F.col("_d") - 1) / 2)).first()[0] or 0
    n_parts = pair_tasks(edges, total)
    sized = edges.join(deg, "owner")
    parts = stored(sized.groupBy("friend").agg(F.sum("_d").alias("_n")).select("friend", _parts("_n").alias("parts")))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(block_size))).cast("bigint")
    place = _place("friend")
    blocks = sized.join(parts, "friend").groupBy(
        "owner", nb.alias("_nb"), F.shiftright(place * nb, PLACE_BITS).alias("_b")).agg(
        F.sort_array(F.collect_list(F.struct(place.alias("place"), "friend", "parts"))).alias("held"))
    unit = ["owner", "bi", "bj"]
    left = blocks.select("owner", F.col("_b").alias("bi"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_b"))).alias("bj"),
                         F.col("held.friend").alias("x"), F.col("held.parts").alias("parts")).repartition(n_parts, *unit)
    right = blocks.select("owner", F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("bi"), F.col("_b").alias("bj"),
                          F.col("held.friend").alias("y")).repartition(n_parts, *unit)
    stripes = left.join(right, unit).select("bi", "bj", "y", F.posexplode(F.arrays_zip("x", "parts")).alias("at", "later")).select(
        F.col("later.x").alias("x"), F.col("later.parts").alias("parts"),
        F.when(F.col("bi") == F.col("bj"), F.slice("y", F.lit(1), F.col("at"))).otherwise(F.col("y")).alias("ids"))
    counts = _opened(stripes, "x", n_parts).groupBy("x", "part", "id").agg(F.count(F.lit(1)).alias("mutual"))
    return counts.select(F.greatest("x", "id").alias("id_hi"), F.least("x", "id").alias("id_lo"), "mutual")


def id_list_counts(edges: DataFrame) -> DataFrame:
    """For every id, the number of owners whose set holds it (an upper bound on its pair counts)."""
    return edges.groupBy(F.col("friend").alias("id")).agg(F.count(F.lit(1)).alias("lists"))


def stored(per_key: DataFrame) -> DataFrame:
    """A per-key result as a stored table.

    Joined straight from its aggregation, it would keep adaptive execution from
    splitting the other side, where one popular id may hold many rows.
    """
    ensure_checkpoint_dir(per_key.sparkSession)
    return per_key.checkpoint()


def _edges_of_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    return edges.join(stored(ids.select(F.col("id").alias("friend"))), "friend", "left_semi")


def top_mutual_friend_pairs(edges: DataFrame, k: int = 10, block_size: int = DEFAULT_BLOCK_SIZE,
                            first_candidates: int = 512) -> DataFrame:
    """The k pairs held together by the most owners; ties by id_hi, id_lo ascending.

    Exact, with pruning: a pair's count is at most the number of lists holding
    its rarer id.  Taking the ids held by at least ``t`` lists, counting their
    pairs exactly and finding a k-th count of at least ``t`` proves that no pair
    with a rarer id can reach or tie the top k.  Otherwise ``t`` is lowered
    (the candidate set grows fourfold) until the proof holds or the candidate
    set holds every id, when every pair has been counted.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()  # read several times below; also cuts the parse lineage
    lists = id_list_counts(edges)
    n_all = lists.count()
    m = first_candidates
    while True:
        t = lists.orderBy(F.col("lists").desc()).limit(m).agg(F.min("lists")).first()[0] or 1
        candidates = lists.filter(F.col("lists") >= t).select("id")
        n_ids = candidates.count()
        complete = n_ids >= n_all
        subset = edges if complete else _edges_of_ids(edges, candidates)
        best = top_k(pair_counts(subset, block_size), "mutual", ["id_hi", "id_lo"], k).collect()
        if complete or (len(best) == k and best[-1]["mutual"] >= t):
            return edges.sparkSession.createDataFrame(best, "id_hi bigint, id_lo bigint, mutual bigint")
        m *= 4


def mutual_friend_counts(edges: DataFrame, min_mutual: int = 2,
                         block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs with at least ``min_mutual`` mutual friends.

    Ids held by fewer than ``min_mutual`` lists cannot reach the threshold, so
    their entries are dropped before pairs are formed.
    """
    if min_mutual > 1:
        edges = _edges_of_ids(edges, id_list_counts(edges).filter(F.col("lists") >= min_mutual))
    return pair_counts(edges, block_size).filter(F.col("mutual") >= min_mutual)


def friendship_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs that are friends in at least one direction."""
    return (edges.filter(F.col("owner") != F.col("friend"))
            .select(F.greatest("owner", "friend").alias("id_hi"), F.least("owner", "friend").alias("id_lo"))
            .distinct())


def mutual_pairs_not_friends(edges: DataFrame, min_mutual: int = 2,
                             block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs with at least ``min_mutual`` mutual friends that are not yet friends."""
    edges = stored(edges)
    return mutual_friend_counts(edges, min_mutual, block_size).join(
        friendship_pairs(edges), ["id_hi", "id_lo"], "left_anti")


def owner_degrees(lists: DataFrame) -> DataFrame:
    """Per owner, the number of distinct friend ids over all its lines, itself excluded."""
    entries = lists.select(F.col("user_id"), F.explode_outer("friends.id").alias("friend"))
    return entries.groupBy("user_id").agg(
        F.count_distinct(F.when(F.col("friend") != F.col("user_id"), F.col("friend"))).alias("degree"))


def friend_degree_distribution(lists: DataFrame) -> DataFrame:
    return owner_degrees(lists).groupBy("degree").agg(F.count(F.lit(1)).alias("owners"))


def top_hub_owners(lists: DataFrame, k: int = 20) -> DataFrame:
    return top_k(owner_degrees(lists), "degree", ["user_id"], k)


def friend_mask_histogram(lists: DataFrame) -> DataFrame:
    return (lists.select(F.explode("friends.mask").alias("mask"))
            .groupBy("mask").agg(F.count(F.lit(1)).alias("entries")))


def friend_graph_asymmetry(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """Directed edges, those returned, those to ids without a list, and the rest.

    Both checks are aggregations rather than joins on the friend id: popular
    accounts appear in very many lists, and grouping lets partial aggregation
    fold those repeats before the shuffle.
    """
    directed = edges.filter(F.col("owner") != F.col("friend"))
    by_pair = (directed.groupBy(F.greatest("owner", "friend").alias("a"), F.least("owner", "friend").alias("b"))
               .agg(F.count(F.lit(1)).alias("_dirs")))
    pair_stats = by_pair.agg(
        F.coalesce(F.sum("_dirs"), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.sum(F.when(F.col("_dirs") == 2, F.lit(2)).otherwise(F.lit(0))), F.lit(0))
        .cast("bigint").alias("reciprocated"))
    incoming = directed.select(F.col("friend").alias("id"), F.lit(1).alias("_in"), F.lit(0).alias("_own"))
    owners = lists.select(F.col("user_id").alias("id"), F.lit(0).alias("_in"), F.lit(1).alias("_own"))
    per_id = incoming.unionByName(owners).groupBy("id").agg(
        F.sum("_in").alias("_in"), F.max("_own").alias("_own"))
    dangling = per_id.agg(F.coalesce(F.sum(F.when(F.col("_own") == 0, F.col("_in"))), F.lit(0))
                          .cast("bigint").alias("dangling"))
    return (pair_stats.select("edges", "reciprocated", dangling.scalar().alias("dangling"))
            .withColumn("one_way", F.col("edges") - F.col("reciprocated") - F.col("dangling")))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    m = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return (both.filter(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    oriented = (e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                .filter(F.col("u") != F.col("v")).distinct())
    m = stored(oriented.groupBy("u").agg(F.min("v").alias("m")))
    linked = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (linked.unionByName(m.select("u", F.col("m").alias("v")))
            .filter(F.col("u") != F.col("v")).distinct())


_P1 = 1_000_000_007
_P2 = 998_244_353


def _signature(e: DataFrame):
    row = e.agg(F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(_P1))), F.lit(0)).alias("h1"),
                F.coalesce(F.sum(F.pmod(F.hash("u", "v").cast("bigint"), F.lit(_P2))), F.lit(0)).alias("h2")).first()
    return (row["n"], row["h1"], row["h2"])


def friend_components(lists: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each node with the smallest id of its connected component.

    Alternating large-star and small-star contraction (Kiveris et al., 2014)
    converges in a logarithmic number of rounds.  Each round's edges are
    checkpointed to the session's checkpoint folder, which cuts the lineage
    and lets a lost executor recover from the last round instead of the first.
    Only a three-number signature of each round reaches the driver.
    """
    ensure_checkpoint_dir(lists.sparkSession)
    e = (edges.filter(F.col("owner") != F.col("friend"))
         .select(F.greatest("owner", "friend").alias("u"), F.least("owner", "friend").alias("v"))
         .distinct()).checkpoint()
    sig = _signature(e)
    for _ in range(max_rounds):
        e2 = _small_star(_large_star(e)).checkpoint()
        sig2 = _signature(e2)
        e = e2
        if sig2 == sig:
            break
        sig = sig2
    else:
        raise RuntimeError("connected components did not converge")
    nodes = (lists.select(F.col("user_id").alias("user_id"))
             .unionByName(edges.select(F.col("friend").alias("user_id"))).distinct())
    parent = e.groupBy("u").agg(F.min("v").alias("root"))
    return (nodes.join(parent, nodes.user_id == parent.u, "left")
            .select("user_id", F.least(F.col("user_id"), F.coalesce("root", "user_id")).alias("component")))


def approx_top_mutual_pairs(edges: DataFrame, fraction: float = 0.25, k: int = 10, seed: int = 7,
                            block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Estimate the top mutual-friend pairs from a uniform sample of owners.

    Each owner's whole set is kept or dropped together (a hash of the owner
    id), so the sample's pair counts scaled by ``1 / fraction`` are unbiased
    estimates and the pair explosion shrinks by the same factor.
    """
    keep = (F.abs(F.xxhash64(F.col("owner"), F.lit(seed))) % F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))
    sampled = edges.filter(keep)
    counts = pair_counts(sampled, block_size).withColumn(
        "mutual_est", F.col("mutual").cast("double") / F.lit(fraction))
    return top_k(counts, "mutual_est", ["id_hi", "id_lo"], k).select("id_hi", "id_lo", "mutual_est", "mutual")


def _friends_of_friends(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, with_known: bool = False) -> DataFrame:
    """(owner, friend) once for every friend of ``owner`` whose own set holds ``friend``.

    With ``with_known`` each id in the owner's own set comes once more, marked as ``known``, and
    ``part`` tells which rows of an owner share a task.

    A popular account links everyone who lists it with everyone on its list.  Both
    sides are cut into blocks, and each pair of blocks is joined on its own.
    """
    def blocks(n: str):
        return F.ceil(F.col(n) / F.lit(block_size)).cast("int")

    listed = edges.groupBy(F.col("friend").alias("via")).agg(F.count(F.lit(1)).alias("_in"))
    listing = edges.groupBy(F.col("owner").alias("via")).agg(F.count(F.lit(1)).alias("_out"))
    via = stored(listed.join(listing, "via").select(
        "via", blocks("_in").alias("n_in"), blocks("_out").alias("n_out"), "_out", (F.col("_in") * F.col("_out")).alias("paths")))
    n_parts = pair_tasks(edges, via.agg(F.sum("paths")).first()[0] or 0)
    links = edges.withColumnRenamed("friend", "via").join(via, "via", "left")
    parts = stored(links.groupBy("owner").agg(F.sum(F.coalesce("_out", F.lit(0)) + 1).alias("_n")).select("owner", _parts("_n").alias("parts")))

    unit = ["via", "bi", "bj"]
    first = links.filter(F.col("_out").isNotNull()).join(parts, "owner").select(
        "via", "owner", "parts", F.pmod(F.xxhash64("owner"), "n_in").cast("int").alias("bi"),
        F.explode(F.sequence(F.lit(0), F.col("n_out") - 1)).alias("bj")).repartition(n_parts, *unit)
    second = edges.withColumnRenamed("owner", "via").join(via, "via").groupBy(
        "via", "n_in", F.pmod(F.xxhash64("friend"), "n_out").cast("int").alias("bj")).agg(F.sort_array(F.collect_list("friend")).alias("ids")).select(
        "via", "ids", "bj", F.explode(F.sequence(F.lit(0), F.col("n_in") - 1)).alias("bi")).repartition(n_parts, *unit)
    found = first.join(second, unit).select("owner", "parts", "ids", F.lit(False).alias("known"))
    if not with_known:
        return _opened(found, "owner", n_parts).select("owner", F.col("id").alias("friend"))
    own = edges.join(parts, "owner").select("owner", "parts", F.array("friend").alias("ids"), F.lit(True).alias("known"))
    return _opened(found.unionByName(own), "owner", n_parts).withColumnRenamed("id", "friend")


def friend_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` people for every owner: friends of most of its friends, but not on its own list.

    Known friends are counted along with the candidates and left out afterwards,
    which saves a join of all candidates with all lists.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter(F.col("owner") != F.col("friend")).checkpoint()
    counts = _friends_of_friends(edges, with_known=True).filter(F.col("owner") != F.col("friend")).groupBy("owner", "part", "friend").agg(
        F.count(F.lit(1)).alias("mutual"), F.max("known").alias("known"))
    candidates = counts.filter(~F.col("known")).select(F.col("owner").alias("user_id"), F.col("friend").alias("friend_id"), "mutual")
    return (top_k_per_group(candidates, ["user_id"], "mutual", ["friend_id"], k)
            .select("user_id", "rank", "friend_id", "mutual"))


def friend_influence(lists: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5,
                     max_rounds: int = 200) -> DataFrame:
    """PageRank of every id in the graph: listed by influential users, a user is influential.

    Users without friends spread their influence over everyone.  Rounds end when no
    influence changes by more than ``tolerance`` of itself.  Each round is stored, so
    a lost executor costs at most that round, and only three numbers reach the driver.
    """
    ensure_checkpoint_dir(lists.sparkSession)
    links = edges.filter(F.col("owner") != F.col("friend"))
    degrees = stored(links.groupBy("owner").agg((F.lit(damping) / F.count(F.lit(1))).alias("weight")))
    links = links.join(degrees, "owner").checkpoint()
    nodes = lists.select("user_id").unionByName(edges.select(F.col("friend").alias("user_id"))).distinct().checkpoint()
    n = nodes.count()
    ranks = nodes.select("user_id", F.lit(1 / max(n, 1)).alias("influence"))
    for _ in range(max_rounds if n else 0):
        passed = links.join(ranks, links.owner == ranks.user_id).select(
            F.col("friend").alias("user_id"), (F.col("influence") * F.col("weight")).alias("gained"), F.lit(0.0).alias("before"))
        kept = ranks.select("user_id", F.lit(0.0).alias("gained"), F.col("influence").alias("before"))
        gained = passed.unionByName(kept).groupBy("user_id").agg(F.sum("gained").alias("gained"), F.max("before").alias("before")).checkpoint()
        spread = (1 - gained.agg(F.sum("gained")).first()[0]) / n
        ranks = gained.select("user_id", (F.col("gained") + F.lit(spread)).alias("influence"), "before")
        if ranks.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0] <= tolerance:
            break
    else:
        if n:
            raise RuntimeError("friend influence did not converge")
    return ranks.select("user_id", "influence")
