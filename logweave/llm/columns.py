"""Array arithmetic over the text of Arrow batches.

Functions here see a batch's strings as one byte array with an offset per text, so work on
characters, words and shingles runs in numpy for many texts at once.  Batches are first cut into
slices of a few megabytes, which bounds a task's memory whatever the batch size; a single text is
never cut.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters are compared in
lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self) -> tuple:
        return _Powers, ()  # tasks compute their own

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            self.up = np.full(size, _BASE, np.uint64)
            self.down = np.full(size, _INVERSE, np.uint64)
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        return self.up, self.down


_POWERS = _Powers()


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Spans:
    """64-bit hashes of arbitrary byte ranges of one array, equal for equal bytes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _POWERS.of(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def raw(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``before, turn`` such that ``(sums[end] - before) * turn`` tells ranges from ``starts`` apart, unmixed."""
        return self.sums[starts], self.down[starts]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 offsets of the texts' words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[LOWER[data]]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    finishes[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in lower case, and the n + 1 offsets of the texts' words."""
    starts, ends, at = word_spans(data, offsets)
    return Spans(LOWER[data]).hash(starts, ends), at


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words; a text of fewer words has one run with all of them."""
    counts = np.diff(at)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    to = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(at[:-1] - to[:-1], n) + np.arange(to[-1])
    length = np.repeat(np.minimum(counts, size), n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    up, _ = _POWERS.of(size)
    out = length.astype(np.uint64)
    for k in range(size):
        out = out + np.where(k < length, padded[first + k] * up[k + 1], np.uint64(0))
    return mix(out), to


def hash_text(value: str) -> int:
    """The hash that ``Spans`` gives to a text's lower-case bytes."""
    data = LOWER[np.frombuffer(value.encode(), np.uint8)]
    return int(Spans(data).hash(np.array([0]), np.array([len(data)]))[0])
