"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three letters, word ends
marked) by rank.  A document gets the language whose profile needs the fewest places moved to
match the document's own ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.columns import slices, text_bytes

UNDETERMINED = "und"
PROFILE_SIZE = 300
#: Text that is counted at once, about; its n-grams take many times as much memory.
COUNTED_BYTES = 1 << 19
#: What is assumed of scores before any is seen, and the rows that this counts for.
ASSUMED_MEAN, ASSUMED_SPREAD, ASSUMED_ROWS = 0.5, 0.1, 3
_LETTER_BITS = 18  # every letter's code point is below 2**18
_BLOCK = 1 << 20


class _Letters:
    """For each code point: its lower-case form if it is a letter, otherwise 0."""

    table: np.ndarray | None = None

    @classmethod
    def of(cls, codes: np.ndarray) -> np.ndarray:
        if cls.table is None:
            lower = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(1 << _LETTER_BITS)]
            cls.table = np.array(lower, np.int64)
        return cls.table[np.minimum(codes, (1 << _LETTER_BITS) - 1)]


def texts_as_letters(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text as lower-case letters, every other run of characters as one 0."""
    data, offsets = text_bytes(column)
    codes = _Letters.of(np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32))
    firsts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    for start, end in zip(firsts[:-1], firsts[1:], strict=True):
        text = codes[start:end]
        keep = text != 0
        keep[1:] |= text[:-1] != 0
        yield np.concatenate([[0], text[keep], [0]]) if keep.any() else text[:0]


def _block_grams(text: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the block from ``start`` on; the next block counts the pair at its own start."""
    last, text = start + _BLOCK + 2 >= len(text), text[start:start + _BLOCK + 2]
    one = text[1:-1]
    two = (text[:-1] << _LETTER_BITS) | text[1:]
    three = (two[:-1] << _LETTER_BITS) | text[2:]
    two = two if last else two[:-1]
    grams = np.concatenate([one[one != 0], two[two != 0], three[one != 0]])
    grams.sort()
    edges = np.concatenate([[0], np.flatnonzero(grams[1:] != grams[:-1]) + 1, [len(grams)]])
    return grams[edges[:-1]], np.diff(edges)


def count_grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text in ascending order, and how often each occurs.

    Long texts are counted in blocks, so memory stays at a block and the distinct n-grams.
    """
    if not text.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, counts = _block_grams(text, 0)
    for start in range(_BLOCK, len(text) - 2, _BLOCK):
        more, n = _block_grams(text, start)
        joined, where = np.unique(np.concatenate([grams, more]), return_inverse=True)
        grams, counts = joined, np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
    return grams, counts


def top_grams(text: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by code."""
    grams, counts = count_grams(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Ranked n-grams of each language, as one table of known n-grams by language."""

    def __init__(self, ranked: dict[str, list[int]], size: int = PROFILE_SIZE) -> None:
        self.languages, self.size = sorted(ranked), size
        self.grams = np.array(sorted({g for x in ranked.values() for g in x}), np.int64)
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), size, np.int64)
        for row, language in zip(self.ranks, self.languages, strict=True):
            row[np.searchsorted(self.grams, np.array(ranked[language], np.int64))] = np.arange(len(ranked[language]))

    def predict(self, text: np.ndarray) -> tuple[str, float]:
        """Language and score; 1 is a text whose ranking is the profile's own, 0 one that shares nothing."""
        top = top_grams(text, self.size)
        if not len(top) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, at]
        moved = np.where(ranks < self.size, np.abs(ranks - np.arange(len(top))), self.size).sum(axis=1)
        best = int(moved.argmin())
        return self.languages[best], float(1 - moved[best] / (len(top) * self.size))


def _grams_by_language(part: pa.RecordBatch) -> pa.RecordBatch:
    """``l, g, n``: each language's n-grams in the texts of a slice, and how often each occurs."""
    texts: dict[str, list[np.ndarray]] = {}
    for language, letters in zip(part.column("l").to_pylist(), texts_as_letters(part.column("t")), strict=True):
        texts.setdefault(language, []).append(letters)
    counted = {language: count_grams(np.concatenate(x)) for language, x in texts.items()}
    languages = pa.array([language for language, (grams, _) in counted.items() for _ in grams], pa.string())
    grams, counts = (np.concatenate([x[i] for x in counted.values()]) for i in (0, 1))
    return pa.RecordBatch.from_arrays([languages, pa.array(grams), pa.array(counts)], ["l", "g", "n"])


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from all labelled rows of ``docs``, each text counted whole.

    Only languages by n-grams come to the driver, ``size`` of each.  Rows without text or label
    teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t", COUNTED_BYTES):
                yield _grams_by_language(part)

    rows = docs.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("l IS NOT NULL AND t IS NOT NULL")
    by_count = Window.partitionBy("l").orderBy(F.desc("n"), "g")
    ranked: dict[str, list[int]] = {}
    top = (rows.mapInArrow(count, "l string, g long, n long").groupBy("l", "g").agg(F.sum("n").alias("n"))
           .withColumn("r", F.row_number().over(by_count)).where(F.col("r") <= size))
    for r in sorted(top.collect(), key=lambda r: r["r"]):
        ranked.setdefault(r["l"], []).append(r["g"])
    return Profiles(ranked, size)


def identify(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every row of ``docs``, from its whole text.

    A null text, a text without a letter, and every text when no language was learned get ``und``
    and 0.  Repeated rows get one row each; languages at equal distance go in alphabetical order.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t"):
                found = [profiles.predict(x) for x in texts_as_letters(part.column("t"))]
                yield pa.RecordBatch.from_arrays([part.column("k"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, profiles: Profiles, text: str = "text", min_score: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose text has a language and at least ``min_score``, columns unchanged.

    A text that shares no n-gram with any profile scores 0 and has no known language.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = [profiles.predict(x) for x in texts_as_letters(part.column(text))]
                yield part.filter(pa.array([l != UNDETERMINED and s > 0 and s >= min_score for l, s in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: one third of all keys, by checksum."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def least_score(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text", lang: str = "lang") -> float:
    """The score below which a text is in none of the learned languages.

    It lies five standard deviations below the mean score of all labelled rows that are held out from
    training, so that clean texts stay and a few wrong labels hardly move it.  A few assumed rows
    are added to them, so that little evidence gives a low threshold, and none gives 0.
    """
    rows = docs.where(held_out(key) & F.col(lang).isNotNull() & F.col(text).isNotNull())
    score = F.col("score")
    found = identify(rows, profiles, key, text).where(F.col("lang_pred") != UNDETERMINED).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(score), F.lit(0.0)).alias("sum"), F.coalesce(F.sum(score * score), F.lit(0.0)).alias("squares")).first()
    n = found["n"] + ASSUMED_ROWS
    mean = (found["sum"] + ASSUMED_ROWS * ASSUMED_MEAN) / n
    spread = max(0.0, (found["squares"] + ASSUMED_ROWS * (ASSUMED_MEAN**2 + ASSUMED_SPREAD**2)) / n - mean**2) ** 0.5
    return max(0.0, mean - 5 * spread)


def label_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled rows that are not held out, then label every row.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    profiles = learn_profiles(docs.where(~F.coalesce(held_out(), F.lit(False))))
    return identify(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
