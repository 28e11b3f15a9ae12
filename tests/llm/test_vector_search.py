import random

import numpy as np
from pyspark.sql import functions as F

from logweave.llm.vector_search import Cells, quantized, top_inner_products


def brute(vectors, k):
    out = []
    for q, a in vectors.items():
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in vectors.items() if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_brute_force_over_shards_and_ties(spark):
    rng = random.Random(4)
    vectors = {i: [rng.randint(-3, 3) for _ in range(6)] for i in range(400)} | {i: [3] * 6 for i in range(400, 460)}
    rows = spark.createDataFrame([(i, v, "own") for i, v in vectors.items()], "vec_id long, vector array<long>, id string")
    got = top_inner_products(rows, F.col("vec_id") % 5 == 0, k=5, shard_rows=120, query_rows=40)
    assert sorted(map(tuple, got.collect())) == brute(vectors, 5)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    data = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, None), (3, [nan, 0.0]), (4, [inf, 0.0]), (5, [None, 1.0]), (6, []), (7, [0.25, 0.0]), (None, [9.0, 9.0])]
    rows = spark.createDataFrame(data, "vec_id long, e array<float>").select("vec_id", quantized(F.col("e")).alias("vector"))
    got = sorted(map(tuple, top_inner_products(rows, F.lit(True), k=5).collect()))
    assert got == [(0, 1, 1, 128 * 256 - 256), (0, 2, 7, 128 * 64), (1, 1, 0, 128 * 256 - 256), (1, 2, 7, 64 * 256), (7, 1, 1, 64 * 256), (7, 2, 0, 128 * 64)]
    assert top_inner_products(rows.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_floating_point_stay_exact(spark):
    big = 2**28 + 1
    rows = spark.createDataFrame([(0, [big, 1]), (1, [big, 3]), (2, [big, 2])], "vec_id long, vector array<long>")
    got = top_inner_products(rows, F.col("vec_id") == 0).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, big * big + 3), (2, big * big + 2)]


def test_cells_hold_their_vectors_and_far_ones_are_not_visited():
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.integers(0, 9, (300, 4)) + c for c in (0, 100, 200, 300)]).astype(float)
    cells = Cells(vectors[::7], 2)
    own = cells.of(vectors)
    assert sorted(np.bincount(own)) == [300] * 4
    cells.numbers = np.arange(4)
    cells.lows, cells.highs = (np.array([f(vectors[own == c], axis=0) for c in range(4)]) for f in (np.min, np.max))
    queries = rng.integers(-9, 9, (50, 4)).astype(float)
    best = np.array([(vectors[own == c] @ queries.T).max(axis=0) for c in range(4)]).T
    assert (cells.bounds(queries) >= best).all()
    top = np.sort(vectors @ np.ones(4))[-5]
    assert (cells.bounds(np.ones((1, 4))) >= top).sum() == 1


def test_crowded_cells_other_lengths_and_repeated_keys(spark):
    """A third of the vectors are equal, some are shorter, and key 7 comes three times."""
    rng = random.Random(8)
    vectors = {i: [rng.randint(-9, 9) for _ in range(5)] for i in range(200)} | {i: [2, 2, 2, 2, 2] for i in range(200, 300)}
    short = {i: [rng.randint(-9, 9) for _ in range(3)] for i in range(300, 330)}
    repeats = [(7, [-9] * 5), (7, [-9] * 5)]
    vectors[7] = [9] * 5
    rows = spark.createDataFrame([*vectors.items(), *short.items(), *repeats], "vec_id long, vector array<long>")
    got = top_inner_products(rows, F.col("vec_id") % 5 == 0, k=4, shard_rows=32, query_rows=8)
    assert sorted(map(tuple, got.collect())) == sorted(brute(vectors, 4) + brute(short, 4))
