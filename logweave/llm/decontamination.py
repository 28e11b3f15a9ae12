"""Benchmark passages in documents, found despite small edits.

A passage with at most ``e`` edits still shares ``n - q + 1 - q * e`` of its q-grams with the
original of length ``n``, and they all lie on neighbouring diagonals (position in the document
less position in the passage).  Shared q-grams are counted in overlapping bands of diagonals, and
only regions that reach that number are aligned.  Q-grams that repeat within themselves, such as runs
of spaces, match almost anywhere in each other; they are not counted.  Text is compared as UTF-8 bytes, Latin letters in
lower case and every white-space character as a space.

A passage without a q-gram that counts says little inside a sentence.  It is found where it makes
up a whole line, without edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import LOWER, mix, slices, text_bytes
from logweave.session import work_path

GRAM = 12
EDIT_RATE = 0.06
#: Bytes of benchmark text that a task holds at once; a larger benchmark is searched in parts.
PART_BYTES = 8 << 20
#: Pairs of equal q-grams looked at together; more are counted piece by piece.
PAIRS_AT_ONCE = 4_000_000
_TABLE_BITS = 22
_FOLD = np.where(LOWER <= 32, 32, LOWER).astype(np.uint8)


def folded(text: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with white space as spaces and Latin letters, accented ones too, in lower case."""
    out = _FOLD[text]
    accented = np.flatnonzero((out[:-1] == 0xC3) & (out[1:] >= 0x80) & (out[1:] <= 0x9E) & (out[1:] != 0x97)) + 1
    out[accented] += 32
    return out


def edit_budget(length: int, grams: int, rate: float = EDIT_RATE) -> int:
    """Edits allowed in a passage: ``rate`` of its length, but few enough to leave one of the ``grams`` that count."""
    return max(0, min(int(length * rate), (grams - 1) // GRAM))


def telling_grams(text: np.ndarray) -> np.ndarray:
    """Positions of the q-grams of a text that do not repeat after one to four bytes."""
    n = len(text) - GRAM + 1
    telling = np.ones(max(n, 0), bool)
    for period in range(1, 5 if n > 0 else 1):
        same = np.concatenate([[0], np.cumsum(text[:-period] == text[period:])])
        width = GRAM - period
        telling &= same[width:width + n] - same[:n] < width
    return np.flatnonzero(telling)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    n = len(text) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eights = np.empty(len(text) - 7, np.uint64)
    for shift in range(min(8, len(eights))):
        count = (len(text) - shift) // 8
        eights[shift::8] = text[shift:shift + 8 * count].view(np.uint64)
    return mix(eights[:n] * np.uint64(0x9E3779B97F4A7C15) + eights[GRAM - 8:GRAM - 8 + n])


def _counted(rows: np.ndarray) -> np.ndarray:
    """Rows of passage, band, text and count, with the counts of equal bands added up."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    firsts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
    return np.column_stack([rows[firsts, :3], np.add.reduceat(rows[:, 3], firsts)])


class Passages:
    """Benchmark passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[object, str]], rate: float = EDIT_RATE) -> None:
        texts = [(i, folded(np.frombuffer(t.strip().encode(), np.uint8))) for i, t in items]
        grams = [telling_grams(t) for _, t in texts]
        self.short: dict[bytes, list[object]] = {}
        for (i, t), places in zip(texts, grams, strict=True):
            if len(t) and not len(places):
                self.short.setdefault(t.tobytes(), []).append(i)
        texts, grams = [x for x, g in zip(texts, grams, strict=True) if len(g)], [g for g in grams if len(g)]
        self.ids, self.texts = [i for i, _ in texts], [t for _, t in texts]
        self.edits = np.array([edit_budget(len(t), len(g), rate) for t, g in zip(self.texts, grams, strict=True)], np.int64)
        self.needed = np.array([len(g) - GRAM * e for g, e in zip(grams, self.edits, strict=True)], np.int64)
        self.longest = max([len(t) for t in self.short], default=0)
        self.gap = 4 * max([len(t) for t in self.texts], default=0) + 64
        hashes = np.concatenate([*(gram_hashes(t)[g] for t, g in zip(self.texts, grams, strict=True)), np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([*grams, np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.known: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": None}

    def _shared(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Every pair of equal q-grams, in pieces: position in the text, passage, position in the passage."""
        if self.known is None:
            self.known = np.zeros(1 << _TABLE_BITS, bool)
            self.known[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True
        grams = gram_hashes(text)
        every = np.flatnonzero(self.known[grams >> np.uint64(64 - _TABLE_BITS)])
        firsts, lasts = (np.searchsorted(self.hashes, grams[every], side) for side in ("left", "right"))
        pairs = np.cumsum(lasts - firsts)
        start = 0
        while start < len(every):
            stop = max(start + 1, int(np.searchsorted(pairs, (pairs[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
            at, first, n = every[start:stop], firsts[start:stop], (lasts - firsts)[start:stop]
            entry = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            yield np.repeat(at, n), self.item[entry], self.offset[entry]
            start = stop

    def _regions(self, text: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        """(passage, text, first diagonal) of every band that shares enough q-grams with a passage."""
        bands = [np.zeros((0, 4), np.int64)] * 2
        for at, item, offset in self._shared(text):
            doc = np.searchsorted(offsets, at, "right") - 1
            inside = at + GRAM <= offsets[doc + 1]
            at, item, offset, doc = at[inside], item[inside], offset[inside], doc[inside]
            step = self.edits[item] + 1
            diagonal = at - offset + (doc + 1) * self.gap
            for half in (0, 1):
                band = (diagonal + half * step) // (2 * step)
                bands[half] = _counted(np.concatenate([bands[half], _counted(np.stack([item, band, doc, np.ones_like(item)], axis=1))]))
        regions = set()
        for half, (item, band, doc, count) in enumerate(b.T for b in bands):
            step = self.edits[item] + 1
            lows = band * 2 * step - half * step - (doc + 1) * self.gap
            enough = count >= self.needed[item]
            regions |= {(int(i), int(d), int(low)) for i, d, low in zip(item[enough], doc[enough], lows[enough], strict=True)}
        return regions

    def _short_lines(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, object, int, int, int]]:
        """(text, passage's key, start byte, end byte, 0) of every line that is a passage without a q-gram that counts."""
        if not self.short:
            return
        edges = np.union1d(np.flatnonzero(data == 10), offsets)
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            raw = data[start:end].tobytes()
            if len(line := raw.strip()) <= self.longest:
                for key in self.short.get(folded(np.frombuffer(line, np.uint8)).tobytes(), ()) if line else ():
                    doc = int(np.searchsorted(offsets, start, "right")) - 1
                    first = start + raw.index(line) - int(offsets[doc])
                    yield doc, key, first, first + len(line), 0

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, object, int, int, int]]:
        """(text, passage's key, start byte, end byte, edits) of every passage found, positions within the text."""
        text = folded(data)
        regions = self._regions(text, offsets)
        found = {}
        for i, d, low in sorted(regions):
            start, end, edits = self._align(i, text, max(low - int(self.edits[i]), int(offsets[d])), int(offsets[d + 1]))
            if edits <= self.edits[i]:
                found.setdefault((d, i, start - int(offsets[d])), (end - int(offsets[d]), edits))
        return [*((d, self.ids[i], start, end, edits) for (d, i, start), (end, edits) in sorted(found.items())), *self._short_lines(data, offsets)]

    def _align(self, item: int, text: np.ndarray, start: int, end: int) -> tuple[int, int, int]:
        """Best place of a passage within the band that begins at ``start``: its start, end and edits."""
        passage, width = self.texts[item], 4 * int(self.edits[item]) + 4
        region = np.zeros(len(passage) + width, np.uint8)
        real = text[start:min(end, start + len(region))]
        region[:len(real)] = real
        if (same := real.tobytes().find(passage.tobytes())) >= 0:
            return start + same, start + same + len(passage), 0
        one = 1 << 32  # an edit; the lower half of a cell holds where its alignment began
        steps = np.arange(width + 1) * one
        row = np.arange(width + 1)
        for i, letter in enumerate(passage):
            kept = row[:width] + (region[i:i + width] != letter) * one
            row[:width] = np.minimum(kept, row[1:] + one)
            row[width] = row[width] + one
            row = np.minimum.accumulate(row - steps) + steps
        best = int(row[:width].argmin())
        return start + int(row[best] % one), min(start + len(passage) + best, end), int(row[best] // one)


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  passage: str = "text", rate: float = EDIT_RATE, part_bytes: int = PART_BYTES) -> DataFrame:
    """``key, item, start, end, edits`` for every benchmark passage found in a text.

    Positions are characters, the end exclusive.  The benchmark is held in the tasks in parts of
    about ``part_bytes`` and the documents are read once for each part; with several parts, each
    part's finds are stored before the next part is loaded.  Null and empty texts contain nothing,
    null and empty passages are not looked for, and those of fewer than 12 bytes, or that only
    repeat up to four bytes, are found where they make up a line.  Repeated rows are searched one by one.
    """
    items = benchmark.select(F.col(item).alias("i"), F.trim(passage).alias("t")).where("t <> ''")
    total = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    parts = max(1, math.ceil(total / part_bytes))
    kinds = {c: d.schema[n].dataType.simpleString() for c, d, n in (("k", docs, key), ("i", benchmark, item))}
    item_type = pa.int64() if kinds["i"] == "bigint" else pa.int32() if kinds["i"] == "int" else pa.string()

    def search(passages: Passages):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "t"):
                    data, offsets = text_bytes(part.column("t"))
                    if found := passages.find(data, offsets):
                        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                        doc, which, *places = zip(*found, strict=True)
                        doc, start, end, edits = (np.array(x, np.int64) for x in (doc, *places))
                        base = offsets[doc]
                        ids = pa.array(which, item_type)
                        ends = [pa.array(chars[base + x] - chars[base]) for x in (start, end)]
                        yield pa.RecordBatch.from_arrays([part.column("k").take(pa.array(doc)), ids, *ends, pa.array(edits)], ["k", "i", "s", "e", "n"])
        return run

    rows, found = docs.select(F.col(key).alias("k"), F.col(text).alias("t")), []
    for n in range(parts):
        held = items.where(F.pmod(F.xxhash64("t"), F.lit(parts)) == n).collect()
        one = rows.mapInArrow(search(Passages([(r["i"], r["t"]) for r in held], rate)), f"k {kinds['k']}, i {kinds['i']}, s long, e long, n long")
        if parts > 1:
            path = work_path(docs.sparkSession, "passages", uuid4().hex)
            one.write.parquet(path)
            one = docs.sparkSession.read.schema(one.schema).parquet(path)
        found.append(one)
    return reduce(DataFrame.unionByName, found).select(
        F.col("k").alias(key), F.col("i").alias(item), F.col("s").alias("start"), F.col("e").alias("end"), F.col("n").alias("edits"))


def without_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged.

    Rows are told apart by their text, so a missing or shared ``key`` changes nothing.
    """
    printed = docs.select(F.xxhash64(text).alias(key), F.col(text).alias("t"))
    leaks = find_passages(printed, benchmark, key, "t").select(F.col(key).alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs[text]) == leaks["leak"], "left_anti").select(docs.columns)
