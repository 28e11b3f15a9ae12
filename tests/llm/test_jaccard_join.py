import random
import re

import numpy as np

from logweave.llm import jaccard_join
from logweave.llm.components import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall(text.lower() if text else "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = {i: {j for j in sets if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    groups = {}
    for i in sorted(sets):
        front = [i]
        while front:
            j = front.pop()
            if j not in groups:
                groups[j] = i
                front += links[j]
    return {i: (groups[i], len(links[i])) for i in sets}


def corpus():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.randint(40, 200))]
        texts.append(text)
        for _ in range(rng.randint(0, 6)):
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    odd = [None, "", "?!", "one", "One!", "one two", "one two", "a b c d e", "a b c d e f"]
    return [(i, t if t is None or isinstance(t, str) else " ".join(t)) for i, t in enumerate(texts + odd)]


def test_links_and_groups_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], "doc_id long, text string, class string, links string")
    expected = brute(rows)
    for block_rows in (4096, 3):
        got = jaccard_join.similar_documents(docs, target_recall=0.999999, trees=32, block_rows=block_rows).collect()
        assert {r["doc_id"]: (r["group_id"], r["links"]) for r in got} == expected
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for g, _ in expected.values()}


def test_repeated_rows_are_copies(spark):
    a = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, a), (1, a), (2, a + " end"), (3, "own"), (3, "own"), (3, "other"), (None, "x"), (None, "x")], "doc_id long, text string")
    got = jaccard_join.similar_documents(docs).collect()
    assert sorted((r["doc_id"], r["group_id"], r["links"]) for r in got if r["doc_id"] in (1, 2)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2)]
    kept = [(r["doc_id"], r["text"]) for r in jaccard_join.one_of_each_group(docs).collect()]
    assert sorted(x for x in kept if x[0]) == [(1, a), (3, "other"), (3, "own")]


def test_rows_without_a_key_or_with_a_shared_one(spark):
    a = " ".join(f"w{i}" for i in range(100))
    rows = [(None, a), (None, a + " x"), (1, a + " y"), (2, a), (2, "unrelated"), (None, "alone"), (None, "b " + a[300:]), (None, "b " + a[300:] + " c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(jaccard_join.similar_documents(docs).collect(), key=str)
    assert sorted((r["class_id"] or 0, r["group_id"] or 0, r["links"]) for r in got) == [(0, 0, 0), (0, 0, 1), (0, 0, 1), (0, 1, 3), (1, 1, 3), (2, 1, 3), (2, 1, 3), (2, 2, 0)]
    kept = {(r["doc_id"], r["text"]) for r in jaccard_join.one_of_each_group(docs).collect()}
    assert len(kept) == 4 and {(1, a + " y"), (2, "unrelated"), (None, "alone")} < kept


def test_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefixes_shorten_until_the_recall_is_met():
    depth = jaccard_join.prefix_depth(0.8, 16, 12, 0.998)
    assert 1 - (1 - 0.8**depth) ** 16 >= 0.998 > 1 - (1 - 0.8 ** (depth + 1)) ** 16


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_a_chain_is_compared_link_by_link(spark):
    """Neighbours in the chain share most n-grams, documents further apart few."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[5 * i:5 * i + 100])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.similar_documents(docs, target_recall=0.999999, trees=32, block_rows=16).collect()
    assert {r["doc_id"]: (r["group_id"], r["links"]) for r in got} == brute(rows)


def test_pairs_are_candidates_in_one_tree_only():
    rng = np.random.default_rng(3)
    prefixes = rng.integers(0, 4, (50, 6))
    whole = jaccard_join.candidates(prefixes, prefixes)
    assert (whole == (prefixes[:, None] == prefixes[None]).any(axis=2)).all()
    assert (sum(jaccard_join.candidates(prefixes, prefixes, t).astype(int) for t in range(6)) == whole).all()
