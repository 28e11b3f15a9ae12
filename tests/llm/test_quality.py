"""The quality network on held-out rows, its gradients, and its cutting of texts."""

import numpy as np
import pyarrow as pa

from logweave.llm import quality
from logweave.llm.columns import text_bytes

SCHEMA = "doc_id long, text string, score string, k string"


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    got = quality.judge_quality(docs, labels)
    known = got.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert len(known) > 1000 and got.count() == docs.count()
    for label, least in ((0, 0.9), (1, 0.97)):
        found = [r["predicted"] == label for r in known if r["quality"] == label]
        assert sum(found) / len(found) > least


def test_every_window_lies_in_a_chunk():
    texts = ["", "a", "b" * quality.CHUNK, "".join(chr(97 + i % 26) for i in range(3001)), None]
    chunks, at = quality.cut_chunks(*text_bytes(pa.array(texts)))
    for text, start, end in zip(texts, at[:-1], at[1:], strict=True):
        found = {bytes(c[i:i + quality.WIDTH]) for c in chunks[start:end] for i in range(quality.CHUNK - quality.WIDTH + 1)}
        data = (text or "").encode()
        assert end > start and all(data[i:i + quality.WIDTH] in found for i in range(len(data) - quality.WIDTH + 1))
    assert [end - start for start, end in zip(at[:-1], at[1:], strict=True)] == [1, 1, 1, 7, 1]


def test_gradients_match_small_steps():
    rng, network = np.random.default_rng(1), quality.Network(1)
    network.weights = [w.astype(np.float64) for w in network.weights]
    chunks, at = rng.integers(0, 256, (5, quality.CHUNK)).astype(np.uint8), np.array([0, 2, 5])
    labels, importance = np.array([0, 1]), np.array([1.0, 3.0])

    def loss():
        p = network.score(chunks, at)
        return -(importance * np.log(np.where(labels == 1, p, 1 - p))).sum() / importance.sum()

    for weight, gradient in zip(network.weights, network.gradients(chunks, at, labels, importance), strict=True):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[place] += 1e-6
        above = loss()
        weight[place] -= 2e-6
        assert abs((above - loss()) / 2e-6 - gradient[place]) < 1e-4
        weight[place] += 1e-6


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good text.", "own", None), (1, "good text.", "own", None), (2, None, None, None), (3, "", None, None), (None, "x" * 100_000, None, None)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 0), (9, 1)], "doc_id long, quality int")
    got = quality.judge_quality(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
    assert quality.judge_quality(docs, labels.limit(0)).count() == 5 and quality.judge_quality(docs.limit(0), labels).count() == 0
