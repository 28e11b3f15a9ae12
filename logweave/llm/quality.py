"""Quality of texts, judged by a small convolutional network over their bytes.

A text is cut into chunks that overlap by the width of a filter, so that every run of bytes lies
whole in some chunk.  Learned filters slide over a chunk, each one's strongest response is kept,
and the mean of these responses over all chunks of the text gives one probability.

The network is fitted on a bounded sample of labelled rows and chunks; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import slices, text_bytes
from logweave.llm.language_id import held_out

CHUNK, WIDTH, STRIDE = 512, 16, 4
DEPTH, FILTERS = 6, 48
#: Labelled rows, about, that the network learns from, and chunks of each, evenly spread over the text.
TRAINING_ROWS, TRAINING_CHUNKS = 3000, 4
EPOCHS, BATCH, RATE = 8, 32, 0.005
_AT_ONCE = 128  # chunks worked on together


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts, one row each, and the n + 1 offsets of the texts' chunks; an empty text has one chunk of zeros."""
    step, sizes = CHUNK - WIDTH, np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - WIDTH) // step))
    at = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(offsets[:-1], counts) + step * (np.arange(at[-1]) - np.repeat(at[:-1], counts))
    places = first[:, None] + np.arange(CHUNK)
    inside = places < np.repeat(offsets[1:], counts)[:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.minimum(places, len(data))], 0).astype(np.uint8), at


class Network:
    """Byte vectors, filters over them, and the weight of each filter's response."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, scale, shape).astype(np.float32) for scale, shape in (
            (0.5, (256, DEPTH)), (1 / np.sqrt(WIDTH * DEPTH), (WIDTH * DEPTH, FILTERS)), (0, FILTERS), (0.3, FILTERS), (0, 1))]

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        vectors = self.weights[0][chunks].reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * DEPTH, axis=1)[:, ::STRIDE * DEPTH]
        return np.ascontiguousarray(windows).reshape(-1, WIDTH * DEPTH)

    def _responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows of some chunks, and each filter's response to every one."""
        windows = self._windows(chunks)
        return windows, (windows @ self.weights[1]).reshape(len(chunks), -1, FILTERS)

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Each filter's strongest response in every chunk, 0 at least."""
        parts = [self._responses(chunks[i:i + _AT_ONCE])[1].max(axis=1) for i in range(0, len(chunks), _AT_ONCE)]
        return np.maximum(np.concatenate(parts) + self.weights[2], 0)

    def score(self, chunks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text, from the chunks and offsets of :func:`cut_chunks`."""
        means = np.add.reduceat(self.pooled(chunks), at[:-1], axis=0, dtype=np.float64) / np.diff(at)[:, None]
        return 1 / (1 + np.exp(-np.clip(means @ self.weights[3] + self.weights[4], -50, 50)))

    def gradients(self, chunks: np.ndarray, at: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """How the weighted log loss of some texts changes with each weight."""
        _, filters, bias, out, shift = self.weights
        windows, responses = self._responses(chunks)
        best = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + bias, 0)
        counts = np.diff(at)
        means = np.add.reduceat(pooled, at[:-1], axis=0) / counts[:, None]
        error = (1 / (1 + np.exp(-np.clip(means @ out + shift, -50, 50))) - labels) * importance / importance.sum()
        back = np.repeat(error / counts, counts)[:, None] * out * (pooled > 0)
        rows = best + np.arange(len(chunks))[:, None] * responses.shape[1]
        on_filters = np.einsum("nfk,nf->kf", windows[rows], back)
        # How much each byte value counts at each place of each filter.
        seen = chunks[np.arange(len(chunks))[:, None, None], best[:, :, None] * STRIDE + np.arange(WIDTH)].astype(np.int64)
        places = (seen * FILTERS + np.arange(FILTERS)[:, None]) * WIDTH + np.arange(WIDTH)
        weights = np.broadcast_to(back[:, :, None], places.shape)
        counted = np.bincount(places.ravel(), weights.ravel(), 256 * FILTERS * WIDTH).reshape(256, -1)
        on_bytes = counted @ filters.T.reshape(-1, DEPTH)
        return [on_bytes, on_filters, back.sum(axis=0), error @ means, error.sum(keepdims=True)]


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> Network:
    """A network fitted to the chunks of some texts, both classes of equal weight (Adam, fixed seed)."""
    network, rng = Network(seed), np.random.default_rng(seed)
    shares = np.bincount(labels, minlength=2) / max(1, len(labels))
    importance = 0.5 / np.maximum(shares, 1e-9)[labels]
    mean, square, step = [[np.zeros_like(w) for w in network.weights] for _ in range(2)] + [0]
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            some, step = order[start:start + BATCH], step + 1
            at = np.concatenate([[0], np.cumsum([len(texts[i]) for i in some])])
            found = network.gradients(np.concatenate([texts[i] for i in some]), at, labels[some], importance[some])
            for weight, m, s, g in zip(network.weights, mean, square, found, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                weight -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  training_rows: int = TRAINING_ROWS) -> Network:
    """A network fitted to about ``training_rows`` labelled rows, those with the lowest hash of their key.

    Labels are 0 and 1; rows with another label, without a label or without a key teach nothing,
    of several labels the lowest counts, and a null text counts as empty.  Up to ``TRAINING_CHUNKS`` chunks of each text are used.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(label).cast("int").alias("y"))
    share = min(1.0, training_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("k"), F.lit(1 << 30)) < share * (1 << 30)).groupBy("k").agg(F.min("y").alias("y"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t"):
                chunks, at = cut_chunks(*text_bytes(part.column("t")))
                some = [chunks[np.unique(np.linspace(a, b - 1, TRAINING_CHUNKS).astype(int))].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("k"), part.column("y"), pa.array(some, pa.binary())], ["k", "y", "chunks"])

    # The picked keys are few, whatever the number of labels.
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(picked), "k")
    kind = docs.schema[key].dataType.simpleString()
    found = sorted(rows.select("k", "y", "t").mapInArrow(sample, f"k {kind}, y int, chunks binary").collect())
    return fit([np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK) for r in found], np.array([r["y"] for r in found], np.int64))


def score_quality(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score, predicted`` for every row of ``docs``, from its whole text.

    ``score`` is the probability of good quality, ``predicted`` 1 from one half on.  Null and empty
    texts are scored as a chunk of zero bytes; repeated rows get one row each.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t"):
                scores = network.score(*cut_chunks(*text_bytes(part.column("t"))))
                yield pa.RecordBatch.from_arrays([part.column("k"), pa.array(scores, pa.float64()), pa.array(scores >= 0.5).cast(pa.int32())], [key, "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(score, f"`{key}` {kind}, score double, predicted int")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled rows that are not held out, then score every row.

    Returns ``doc_id, held_out, score, predicted``.
    """
    network = learn_quality(docs, labels.where(~F.coalesce(held_out(), F.lit(False))))
    return score_quality(docs, network).select("doc_id", held_out().alias("held_out"), "score", "predicted")
