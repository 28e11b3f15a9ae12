import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import piece_sampling

ODD = [None, "", " ", "  two  spaces ", "line\n\nbreak\ttab\r\n", "▁ is a letter here", "日本語 и текст 🙂", "x" * 5000, "é" * 300, "nul\x00", "the the the"]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with a piece model")
    return piece_sampling.PieceModel(piece_sampling.model_path())


def test_round_trip_of_odd_texts_and_reproducible(spark, model):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD)], "doc_id long, text string, pieces string")
    got = piece_sampling.sample_pieces(docs, model)
    first = {r["doc_id"]: r["pieces"] for r in got.collect()}
    assert first[0] is None and first[1] == []
    assert {r["doc_id"]: r["text"] for r in piece_sampling.decode_pieces(got, model).collect()} == dict(enumerate(ODD))
    assert all(r["lossless"] for r in got.collect())
    assert {r["doc_id"]: r["pieces"] for r in piece_sampling.sample_pieces(docs.repartition(3).orderBy(F.desc("doc_id")), model).collect()} == first
    assert {r["doc_id"]: r["pieces"] for r in piece_sampling.sample_pieces(docs, model, seed=1).collect()} != first
    assert piece_sampling.sample_pieces(docs.limit(0), model).count() == 0


def test_samples_follow_the_lattice_probabilities(model):
    word, n = b" the", 40_000
    chance = {tuple([i]): c for i, c in zip(model.ids.tolist(), model.chances.tolist(), strict=True)}
    spelled = {model.decode(np.array([i])).tobytes(): i for i in model.ids.tolist()}

    def ways(rest):
        if not rest:
            return {(): 1.0}
        return {(spelled[rest[:k]], *more): chance[(spelled[rest[:k]],)] * p for k in range(1, len(rest) + 1) if rest[:k] in spelled for more, p in ways(rest[k:]).items()}

    # Many rows with the same word, each with its own seed.
    data = np.frombuffer(word * n, np.uint8)
    ids, at = model.encode(data, np.arange(n + 1) * len(word), np.arange(n, dtype=np.uint64))
    seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:], strict=True))
    expected = ways(word)
    total = sum(expected.values())
    assert set(seen) <= set(expected)
    assert all(abs(seen[w] / n - p / total) < 0.01 for w, p in expected.items())


def test_pieces_run_over_every_place_of_a_long_run(model):
    n, text = 3000, "这是一个没有空格的句子我们可以使用人工智能" * 5 + "abcabcab" * 40
    letters = np.cumsum([0, *(len(c.encode()) for c in " " + text)])
    data = np.frombuffer((" " + text).encode() * n, np.uint8)
    ids, at = model.encode(data, np.arange(n + 1) * letters[-1], np.arange(n, dtype=np.uint64))
    ends = np.cumsum(model.sizes[ids]) % letters[-1]
    cut = np.bincount(ends, minlength=letters[-1])[letters[1:-1]] / n

    # The exact share of segmentations that are cut at each letter, by sums from both ends.
    spelled = {model.decode(np.array([i])).tobytes(): c for i, c in zip(model.ids.tolist(), model.chances.tolist(), strict=True)}
    body, size = (" " + text).encode(), int(letters[-1])
    starts = set(letters.tolist())

    def edges(a):
        known = [(a + k, spelled[body[a:a + k]]) for k in model.lengths.tolist() if a + k <= size and body[a:a + k] in spelled]
        letter = next((b for b in letters.tolist() if b > a), size)
        return known if a not in starts or any(b == letter for b, _ in known) else [*known, (letter, model.byte_chance ** (letter - a))]

    before, after = np.zeros(size + 1, np.longdouble), np.zeros(size + 1, np.longdouble)
    before[0] = after[size] = 1
    steps = {a: [(b, np.longdouble(c)) for b, c in edges(a)] for a in sorted(starts - {size})}
    for a in sorted(steps):
        for b, c in steps[a]:
            before[b] += before[a] * c
    for a in sorted(steps, reverse=True):
        after[a] = sum(c * after[b] for b, c in steps[a])
    exact = np.array([float(before[a] * after[a] / before[size]) for a in letters[1:-1]])
    assert np.abs(cut - exact).max() < 0.05 and (exact < 0.99).sum() > 200
