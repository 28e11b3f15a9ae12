"""Removal of repeated runs of lines.

The corpus is seen as sequences of line ids, one for each document, and every line begins a
suffix.  Prefix doubling names the first 1, 2, 4, ... lines of every suffix from the names of
their halves; equal names stand for equal runs, and any other length is named by two overlapping
powers of two.  A suffix never reaches into another document, so the doubling runs where the text
is read.  Two kinds of runs are named: the shortest of a set weight that starts at each line, and
the shortest that ends at each line.  One exchange by name then gathers equal runs; the earliest
stays and later ones are deleted.  Every line of a longer repeated run lies in one of these runs
within it, so together they cover every maximal repeated run to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import Spans, mix, slices, text_bytes, word_spans
from logweave.session import ensure_checkpoint_dir

MIN_WORDS = 25


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line without its line feed, and the n + 1 offsets of the texts' lines."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], feeds]), kind="stable")
    before = np.searchsorted(feeds, offsets)
    return starts, ends, before + np.arange(len(offsets))


def run_names(ids: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A name for each run of ``lengths[i]`` ids from ``firsts[i]`` on, equal for equal runs."""
    out, names, size = np.zeros(len(firsts), np.uint64), ids, 1
    while size <= lengths.max(initial=0):
        here = np.flatnonzero((lengths >= size) & (lengths < 2 * size))
        first, length = firsts[here], lengths[here]
        out[here] = mix(mix(names[first] + length.astype(np.uint64)) + names[first + length - size])
        second = np.zeros_like(names)
        second[:-size] = names[size:]
        names, size = mix(mix(names) + second), 2 * size
    return out


def shortest_runs(words: np.ndarray, at: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines and lengths of the shortest runs of ``min_words`` words within a text.

    There is one from each line on, and one up to each line with a word at which none of those ends.
    """
    total, lines = np.concatenate([[0], np.cumsum(words)]), np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + min_words)
    whole = ends <= np.repeat(at[1:], np.diff(at))
    firsts, ends = lines[whole], ends[whole]
    ended = np.zeros(len(words) + 1, bool)
    ended[ends] = True
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    more = (words > 0) & ~ended[1:] & (starts >= np.repeat(at[:-1], np.diff(at)))
    return np.concatenate([firsts, starts[more]]), np.concatenate([ends - firsts, (lines + 1 - starts)[more]])


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``k, print, line, lines``: runs of at least ``min_words`` words that occur earlier in the corpus.

    Earlier means at a smaller key, or at an earlier line of the same text.  ``print`` is the
    text's hash, so rows that share a key keep their own runs.  A run ends in a line that has a word.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t"):
                data, offsets = text_bytes(part.column("t"))
                starts, ends, at = line_spans(data, offsets)
                begins, _, _ = word_spans(data, offsets)
                firsts, lengths = shortest_runs(np.searchsorted(begins, ends) - np.searchsorted(begins, starts), at, min_words)
                names = run_names(Spans(data).hash(starts, ends), firsts, lengths)
                doc = np.searchsorted(at, firsts, "right") - 1
                rows = pa.array(doc)
                yield pa.RecordBatch.from_arrays([part.column("k").take(rows), part.column("print").take(rows), pa.array(firsts - at[doc]),
                                                  pa.array(lengths), pa.array(names.view(np.int64))], ["k", "print", "line", "lines", "name"])

    rows = docs.select(F.col(key).cast("long").alias("k"), F.xxhash64(text).alias("print"), F.col(text).alias("t")).where("k IS NOT NULL AND t IS NOT NULL")
    found = rows.mapInArrow(runs, "k long, print long, line long, lines long, name long").checkpoint()
    intervals = (found.groupBy("name").agg(F.min(F.col("k")).alias("first_key"), F.count("*").alias("n")).where("n > 1").checkpoint())
    # A key's own first line of the run is needed only where the run begins in that same key.
    inside = found.join(intervals, "name")
    again = inside.where("k > first_key").select("k", "print", "line", "lines")
    same = inside.where("k = first_key")
    firsts = same.groupBy("name", "k").agg(F.min("line").alias("first_line"))
    return again.unionByName(same.join(firsts, ["name", "k"]).where("line > first_line").select("k", "print", "line", "lines"))


def without_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                          count: str = "removed") -> DataFrame:
    """``docs`` with later copies of repeated runs of lines cut from ``text``, and ``removed``, the lines cut.

    Each row keeps its other columns.  Rows with a null key or text, and texts without such a run,
    stay as they are with 0 lines removed; rows that repeat a key and its text lose the same lines.
    A text of which no line remains becomes empty.  ``count`` names the column of lines cut; one of
    that name in ``docs`` is replaced.
    """
    docs = docs.drop(count)
    runs = repeated_runs(docs, key, text, min_words).groupBy("k", "print").agg(F.collect_set(F.struct("line", "lines")).alias("runs"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(key).cast("long").alias("k"), F.xxhash64(text).alias("print"))
    joined = rows.join(runs, ["k", "print"], "left").select("row", "runs")
    names, place = docs.columns, docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("row").flatten()
            texts, removed = [], []
            for value, found in zip(columns[place], batch.column("runs"), strict=True):
                kept, gone = value.as_py(), 0
                if found.is_valid:
                    lines = kept.split("\n")
                    drop = np.zeros(len(lines) + 1, np.int64)
                    for run in found.as_py():
                        drop[run["line"]] += 1
                        drop[run["line"] + run["lines"]] -= 1
                    keep = np.cumsum(drop[:-1]) == 0
                    gone = int(len(lines) - keep.sum())
                    kept = "\n".join([line for line, k in zip(lines, keep, strict=True) if k])
                texts.append(kept)
                removed.append(gone)
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, count])

    return joined.mapInArrow(cut, docs.withColumn(count, F.lit(0).cast("long")).schema)
