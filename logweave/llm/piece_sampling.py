"""Reproducible sampled segmentations of text into SentencePiece pieces, and their decoding.

A text's lattice holds every way to write it with the vocabulary.  Forward filtering sums the
probability of all ways to reach each position; backward sampling then draws pieces from the end,
each in proportion to the ways that lead to it.  The random numbers come from the row's key and
the place in the text, so a row is cut the same way in every run and on every cluster.

No piece runs over the start of a word, so the lattice falls apart into words: each distinct word
of a slice is filtered once, and all its occurrences are sampled together in numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import Spans, mix, slices, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
#: Runs of more bytes without a space are cut where no piece runs over, and their sums are kept in range.
WORD_BYTES = 64
#: Text that is cut at once, about; the lattice takes many times as much memory.
LATTICE_BYTES = 1 << 19
_SPACE = "▁"
_SLOT_BITS = 18
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)
_SCALE = 500.0  # per byte, keeps the sums of long words within floating point


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceModel:
    """Pieces of a SentencePiece model with byte fallback, as bytes with a probability each.

    The probability of the r-th best piece is in proportion to ``(r + 1) ** -sharpness``, since
    models that learn merges have ranks for scores.
    """

    def __init__(self, path: str, sharpness: float = 1.0) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = np.zeros(256, np.int64)
        spelled: list[bytes] = [b""] * len(ids)
        usable = []
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.bytes[value], spelled[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                spelled[i] = model.id_to_piece(i).replace(_SPACE, " ").encode()
                if b" " not in spelled[i].lstrip(b" ") and min(spelled[i]) >= 32:
                    usable.append(i)
        usable.sort(key=lambda i: -model.get_score(i))
        self.sizes = np.array([len(x) for x in spelled], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])[:-1]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        ids = np.array(usable, np.int64)
        spans = Spans(self.spelled)
        before, turn = spans.raw(self.starts[ids])
        hashes = (spans.sums[self.starts[ids] + self.sizes[ids]] - before) * turn
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        # The first entry of each slot, a hash's leading bits; -1 for none, as in most slots.
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.slots[(self.hashes >> _SLOT_SHIFT).astype(np.int64)[::-1]] = np.arange(len(order))[::-1]
        chances = np.arange(1, len(ids) + 1, dtype=np.float64) ** -sharpness
        self.chances = (chances / chances.sum())[order]
        self.byte_chance = float(self.chances.min())
        self.lengths = np.unique(self.sizes[ids])

    def _lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``hashes`` there is a piece's, and the entries of those pieces."""
        entry = self.slots[(hashes >> _SLOT_SHIFT).view(np.int64)]
        left = np.flatnonzero(entry >= 0)
        entry, hashes = entry[left], hashes[left]
        places, entries = [], []
        while len(left):
            there = self.hashes[entry]
            same = there == hashes
            places.append(left[same])
            entries.append(entry[same])
            more = (there < hashes) & (entry + 1 < len(self.hashes))  # entries of a slot are in ascending order
            left, entry, hashes = left[more], entry[more] + 1, hashes[more]
        return np.concatenate([*places, left]), np.concatenate([*entries, left])

    def _edges(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the words of ``data``: word, first byte, size, id and chance, bytes of unknown characters included."""
        word = np.repeat(np.arange(len(at) - 1), np.diff(at))
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        letter = np.diff(np.append(begins, len(data)))
        known, found = np.zeros(len(begins), bool), []
        spans, number, room = Spans(data), np.arange(len(begins)), at[word[begins] + 1] - begins
        first, (before, turn) = begins, spans.raw(begins)
        for size in self.lengths:
            fits = room >= size
            number, room, first, before, turn = number[fits], room[fits], first[fits], before[fits], turn[fits]
            hit, entry = self._lookup((spans.sums[first + size] - before) * turn)
            known[number[hit]] |= letter[number[hit]] == size
            found.append((first[hit], np.full(len(hit), size), self.ids[entry], self.chances[entry]))
        raw = np.flatnonzero(np.repeat(~known, letter))
        found.append((raw, np.ones(len(raw), np.int64), self.bytes[data[raw]], np.full(len(raw), self.byte_chance)))
        first, size, ids, chance = (np.concatenate(x) for x in zip(*found, strict=True))
        return word[first], first, size, ids, chance

    def sample(self, data: np.ndarray, at: np.ndarray, which: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw pieces for each occurrence of a word: word ``which[i]`` of ``data``, by ``seeds[i]``.

        Returns all piece ids in order, and how many each occurrence has.
        """
        word, first, size, ids, chance = self._edges(data, at)
        source, target = first + word, first + size + word  # a word of n bytes has n + 1 positions
        order = np.argsort(target, kind="stable")
        word, source, target, ids = word[order], source[order], target[order], ids[order]
        weight = chance[order] * _SCALE ** size[order]
        depth = target - at[word] - word
        deepest = int(depth.max(initial=0))
        depth = depth.astype(np.int16 if deepest < 1 << 15 else np.int64)
        by_depth = np.argsort(depth, kind="stable")
        cuts = np.searchsorted(depth[by_depth], np.arange(1, deepest + 2))
        reach, ways = np.zeros(len(data) + len(at)), np.zeros(len(weight))
        reach[at[:-1] + np.arange(len(at) - 1)] = 1
        for level, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 1):
            if level % WORD_BYTES == 0:
                self._rescale(reach, at, level)
            if end > start:
                edge = by_depth[start:end]
                ways[edge] = reach[source[edge]] * weight[edge]
                goal = target[edge]
                firsts = np.flatnonzero(np.append(True, goal[1:] != goal[:-1]))
                reach[goal[firsts]] = np.add.reduceat(ways[edge], firsts)
                ways[edge] /= reach[goal]
        used = ways > 0
        source, target, ids = source[used], target[used], ids[used]
        firsts = np.flatnonzero(np.append(True, target[1:] != target[:-1])) if len(target) else np.zeros(0, np.int64)
        number = np.zeros(len(reach), np.int64)
        number[target[firsts]] = np.arange(len(firsts))
        lasts = np.append(firsts[1:], len(target)) - 1
        total = np.cumsum(ways[used])

        begin, place = at[which] + which, at[which + 1] + which
        counts, drawn = np.zeros(len(which), np.int64), []
        active = np.flatnonzero(place > begin)
        while len(active):
            chance = (mix(seeds[active] + np.uint64(len(drawn) + 1)) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
            node = number[place[active]]
            edge, goal = firsts[node], node + chance
            later = np.flatnonzero((total[edge] <= goal) & (edge < lasts[node]))
            while len(later):
                edge[later] += 1
                later = later[(total[edge[later]] <= goal[later]) & (edge[later] < lasts[node[later]])]
            drawn.append((active, ids[edge]))
            counts[active] += 1
            place[active] = source[edge]
            active = active[place[active] > begin[active]]
        ends, out = np.cumsum(counts), np.zeros(counts.sum(), np.int32)
        for step, (own, piece) in enumerate(drawn):
            out[ends[own] - 1 - step] = piece
        return out, counts

    def _rescale(self, reach: np.ndarray, at: np.ndarray, level: int) -> None:
        """Bring the sums at the last positions before ``level`` of each longer word near 1; only their ratio counts."""
        longer = np.flatnonzero(np.diff(at) >= level)
        last = (at[longer] + longer + level)[:, None] - np.arange(1, min(level, int(self.lengths[-1])) + 1)
        reach[last] /= reach[last].max(axis=1, keepdims=True)

    def _cut_runs(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``starts`` of words, and in long ones every start of a character that no piece runs over."""
        sizes = np.diff(np.append(starts, len(data)))
        runs = np.flatnonzero(sizes > WORD_BYTES)
        if not len(runs):
            return starts
        at = np.concatenate([[0], np.cumsum(sizes[runs])])
        place = np.repeat(starts[runs] - at[:-1], sizes[runs]) + np.arange(at[-1])
        _, first, size, _, _ = self._edges(data[place], at)
        across = np.bincount(first + 1, minlength=at[-1] + 1) - np.bincount(first + size, minlength=at[-1] + 1)
        free = (np.cumsum(across)[:-1] == 0) & ((data[place] & 0xC0) != 0x80)
        return np.union1d(starts, place[free])

    def encode(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of every text (each begins with a space that decoding takes off), and the texts' n + 1 offsets."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = self._cut_runs(data, word_starts(data, offsets))
        ends = np.append(starts[1:], len(data))
        codes, _ = pd.factorize(Spans(data).hash(starts, ends))
        one = np.zeros(codes.max() + 1, np.int64)
        one[codes[::-1]] = np.arange(len(codes))[::-1]
        sizes = ends[one] - starts[one]
        at = np.concatenate([[0], np.cumsum(sizes)])
        words = data[np.repeat(starts[one] - at[:-1], sizes) + np.arange(at[-1])]
        doc = np.searchsorted(offsets, starts, "right") - 1
        place = (starts - offsets[doc]).astype(np.uint64)
        ids, counts = self.sample(words, at, codes, mix(seeds[doc] + mix(place + np.uint64(1))))
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that pieces spell."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(ids) else sizes
        return self.spelled[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where no piece can run over: texts, spaces after other characters, and control characters."""
    cut = np.zeros(len(data), bool)
    cut[1:] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] < 32) | (data[:-1] < 32)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def _with_space(column: pa.Array) -> pa.Array:
    column = column.cast(pa.large_binary())
    spaced = pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), column, pa.scalar(b"", pa.large_binary()))
    return pc.if_else(pc.greater(pc.fill_null(pc.binary_length(column), 0), 0), spaced, column)


def sample_pieces(docs: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """``key, pieces, lossless`` for every row: a sampled segmentation of its whole text.

    Equal keys, texts and seeds give equal pieces.  ``lossless`` says that the pieces spell the
    text again, byte for byte.  A null text has null pieces, an empty one an empty list.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t", LATTICE_BYTES):
                data, offsets = text_bytes(_with_space(part.column("t")))
                ids, at = model.encode(data, offsets, part.column("seed").to_numpy().view(np.uint64))
                spelled, sizes = model.decode(ids), np.concatenate([[0], np.cumsum(model.sizes[ids])])[at]
                if np.array_equal(sizes, offsets) and np.array_equal(spelled, data):
                    same = np.ones(len(at) - 1, bool)
                else:
                    same = np.array([np.array_equal(spelled[a:b], data[c:d]) for a, b, c, d in zip(sizes[:-1], sizes[1:], offsets[:-1], offsets[1:], strict=True)])
                none = part.column("t").is_null()
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("k"), pc.if_else(none, pa.scalar(None, lists.type), lists), pa.array(same)], [key, "pieces", "lossless"])

    rows = docs.select(F.col(key).alias("k"), F.xxhash64(F.col(key), F.lit(seed)).alias("seed"), F.col(text).alias("t"))
    return rows.mapInArrow(run, f"`{key}` {kind}, pieces array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model: PieceModel, key: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """``key, text`` for every row of pieces; null pieces give a null text."""
    kind = encoded.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else model.decode(np.array(x, np.int64)).tobytes()[1:].decode() for x in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("k"), pa.array(texts, pa.string())], [key, "text"])

    return encoded.select(F.col(key).alias("k"), F.col(pieces).alias("p")).mapInArrow(run, f"`{key}` {kind}, text string")
