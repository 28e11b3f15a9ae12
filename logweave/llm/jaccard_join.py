"""Self-join of documents by the Jaccard similarity of their word n-grams.

Candidates come from a MinHash LSH forest.  Each tree orders documents by a signature of several
minimum hashes; documents that share a prefix of it are candidates.  The shorter the prefix, the
more similar pairs it finds, so prefixes are shortened until pairs at the threshold are found with
the target probability.  Every candidate pair is then checked on the documents' full n-gram sets.

Documents with the same words in the same order form one class and are compared once, and only
with classes that share a prefix with them.  Classes connected by shared prefixes go to one task
while they fit into a block.  A larger group, such as a long chain of loosely related documents,
is taken apart into its tree nodes, and each pair is compared in the first tree that has it.  Only
counts and a spanning set of links leave a task, so a group of m near copies gives about m rows
and not m * m.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import mix, shingle_hashes, slices, text_bytes, word_hashes
from logweave.llm.components import components
from logweave.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 16
FULL_DEPTH = 12
TARGET_RECALL = 0.998
#: Classes, and bytes of their n-grams, in a block.
BLOCK_ROWS = 4096
BLOCK_BYTES = 64 << 20
#: Bytes of n-grams that small groups share a task with.
PACK_BYTES = 32 << 20
_COLUMNS = 1 << 16
_WHOLE = -1  # in place of a tree's number: the unit is a whole group


def prefix_depth(threshold: float, trees: int = TREES, full_depth: int = FULL_DEPTH, target: float = TARGET_RECALL) -> int:
    """The longest prefix with which ``trees`` trees find a pair at ``threshold`` with probability ``target``."""
    depth = full_depth
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < target:
        depth -= 1
    return depth


def text_class(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit key of each text's word sequence."""
    n = np.diff(at)
    place = np.arange(len(words)) - np.repeat(at[:-1], n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(place.astype(np.uint64) + np.uint64(1))))])
    return mix(sums[at[1:]] - sums[at[:-1]] + n.astype(np.uint64)).view(np.int64)


def tree_prefixes(shingles: np.ndarray, at: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """For every text with n-grams, a row of ``trees`` keys: each tree's signature cut to ``depth`` minimum hashes."""
    filled = at[:-1][np.diff(at) > 0]
    seeds = mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64))
    keys = np.empty((len(filled), trees), np.uint64)
    for tree in range(trees):
        key = np.full(len(filled), tree, np.uint64)
        for level in range(depth):
            k = 2 * (tree * depth + level)
            key = mix(key + np.minimum.reduceat((shingles ^ seeds[k]) * (seeds[k + 1] | np.uint64(1)), filled))
        keys[:, tree] = key
    return keys.view(np.int64)


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, text, and a hash of the text, which tells rows apart that share a key or have none."""
    return docs.select(F.col(key).cast("long").alias("k"), F.xxhash64(text).alias("print"), F.col(text).alias("t"))


def sketches(docs: DataFrame, trees: int, depth: int, key: str, text: str, size: int) -> DataFrame:
    """``k, print, class, prefixes`` of each row; class and prefixes are null where the text has no word."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t"):
                words, at = word_hashes(*text_bytes(part.column("t")))
                shingles, to = shingle_hashes(words, at, size)
                empty = np.diff(to) == 0
                prefixes = tree_prefixes(shingles, to, trees, depth) if len(shingles) else np.zeros((0, trees), np.int64)
                ends = np.concatenate([[0], np.cumsum(~empty)]) * trees
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(prefixes.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("k"), part.column("print"), pa.array(text_class(words, at), mask=empty), lists], ["k", "print", "class", "prefixes"])

    return _rows(docs, key, text).mapInArrow(sketch, "k long, print long, class long, prefixes array<long>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``class, group``: classes connected by shared prefixes (input ``class, prefix``); lone classes are left out."""
    shared = (classes.groupBy("prefix").agg(F.min("class").alias("first"), F.max("class").alias("last"))
              .where("first <> last").select("prefix", "first").checkpoint())
    edges = classes.join(shared, "prefix").select(F.col("class").alias("a"), F.col("first").alias("b"))
    return components(edges).select(F.col("node").alias("class"), F.col("root").alias("group"))


def candidates(left: np.ndarray, right: np.ndarray, tree: int = _WHOLE) -> np.ndarray:
    """Which rows of prefixes agree in some tree, or agree in ``tree`` and in none before it."""
    found = np.zeros((len(left), len(right)), bool)
    for t in range(left.shape[1] if tree == _WHOLE else tree):
        found |= left[:, t, None] == right[None, :, t]
    return found if tree == _WHOLE else (left[:, tree, None] == right[None, :, tree]) & ~found


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float, asked: np.ndarray) -> np.ndarray:
    """Which of the pairs in ``asked`` have a Jaccard similarity of ``threshold`` or more.

    Sets become rows of bits, one for each element that both sides have, and a pair shares the bits
    that are set in both of its rows.
    """
    shared = np.zeros(asked.shape, np.int32)
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), n) for side, n in zip((left, right), sizes, strict=True)]
    values = [np.concatenate(side) for side in (left, right)]
    if left is right:
        common, times = np.unique(values[0], return_counts=True)
        common = common[times > 1]
    else:
        common = np.intersect1d(*values)
    places = [np.searchsorted(common, v) for v in values]
    for start in range(0, len(common), _COLUMNS):
        width = min(_COLUMNS, len(common) - start)
        sides = []
        for side, row, value, place in zip((left, right), rows, values, places, strict=True):
            here = np.flatnonzero((place >= start) & (place < start + width))
            here = here[common[place[here]] == value[here]]
            bits = np.zeros((len(side), -(-width // 64)), np.uint64)
            column = (place[here] - start).astype(np.uint64)
            np.bitwise_or.at(bits, (row[here], (column >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (column & np.uint64(63)))
            sides.append(bits)
        for i in np.flatnonzero(asked.any(axis=1) & sides[0].any(axis=1)):
            partners, filled = np.flatnonzero(asked[i]), np.flatnonzero(sides[0][i])
            shared[i, partners] += np.bitwise_count(sides[1][np.ix_(partners, filled)] & sides[0][i, filled]).sum(axis=1, dtype=np.int32)
    out = np.zeros(asked.shape, bool)
    for i in range(len(left)):
        out[i] = asked[i] & (shared[i] >= threshold * (sizes[0][i] + sizes[1] - shared[i]) - 1e-9)
    return out


def _roots(links: np.ndarray) -> np.ndarray:
    """Least index connected with each row of a symmetric matrix of links."""
    roots = np.full(len(links), -1)
    for i in range(len(links)):
        if roots[i] < 0:
            roots[i], front = i, links[i] & (roots < 0)
            while front.any():
                roots[front] = i
                front = links[front].any(axis=0) & (roots < 0)
    return roots


def _verify(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the classes of one pack: groups or tree nodes, each as one pair of blocks."""
    columns = {c: table.column(c).to_numpy() for c in ("unit", "tree", "low", "high", "block", "class", "copies")}
    order = np.lexsort([columns[c] for c in ("class", "block", "high", "low", "tree", "unit")])
    columns = {c: v[order] for c, v in columns.items()}
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").take(pa.array(order)).to_pylist()]
    prefixes = pc.list_flatten(table.column("prefixes")).to_numpy().reshape(len(order), -1)[order]
    change = np.zeros(len(order), bool)
    for c in ("unit", "tree", "low", "high"):
        change[1:] |= columns[c][1:] != columns[c][:-1]
    cuts = [0, *np.flatnonzero(change), len(order)]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        low, high = columns["low"][start], columns["high"][start]
        middle = start + int(np.searchsorted(columns["block"][start:end], low, side="right"))
        classes, copies, tree = columns["class"], columns["copies"], columns["tree"][start]
        if low == high:
            own = sets[start:end]
            links = similar(own, own, threshold, np.triu(candidates(prefixes[start:end], prefixes[start:end], tree), 1))
            links |= links.T
            out.append((classes[start:end], classes[start:end][_roots(links)], links @ copies[start:end]))
        elif start < middle < end:
            links = similar(sets[start:middle], sets[middle:end], threshold, candidates(prefixes[start:middle], prefixes[middle:end], tree))
            least = np.where(links.any(axis=1), links.argmax(axis=1), -1)
            own = classes[start:middle]
            out.append((own, np.where(least < 0, own, classes[middle:end][least]), links @ copies[middle:end]))
            least = np.where(links.any(axis=0), links.argmax(axis=0), -1)
            own = classes[middle:end]
            out.append((own, np.where(least < 0, own, classes[start:middle][least]), links.T @ copies[start:middle]))
            both = np.zeros((end - start, end - start), bool)
            both[:middle - start, middle - start:] = links
            both |= both.T
            own = classes[start:end]
            out.append((own, own[_roots(both)], np.zeros(len(own), np.int64)))
    if not out:
        out = [(np.zeros(0, np.int64),) * 3]
    return pa.table([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], ["class", "linked", "links"])


def _grouped(docs: DataFrame, threshold: float, shingle_words: int, key: str, text: str, trees: int, target_recall: float,
             block_rows: int, block_bytes: int) -> DataFrame:
    """``k, print, first, lead, links`` of every row; ``first`` and ``lead`` name the least row of its class and group."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    drawn = sketches(docs, trees, prefix_depth(threshold, trees, target=target_recall), key, text, shingle_words).checkpoint()
    known = drawn.where("class IS NOT NULL")
    name = F.struct(F.col("k").isNull().alias("nameless"), "k", "print")
    classes = (known.groupBy("class", "k", "print").agg(F.count("*").alias("rows"), F.first("prefixes").alias("prefixes")).groupBy("class")
               .agg(F.min(F.struct(name.alias("first"), "rows", "prefixes")).alias("least"), F.sum("rows").alias("copies"))
               .select("class", "least.first", "least.rows", "least.prefixes", "copies").checkpoint())
    groups = candidate_groups(classes.select("class", F.explode("prefixes").alias("prefix")))
    members = groups.join(classes, "class").select("class", "group", "first.k", "first.print", "rows", "copies", "prefixes").checkpoint()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t"):
                words, at = word_hashes(*text_bytes(part.column("t")))
                shingles, to = shingle_hashes(words, at, shingle_words)
                sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(to[:-1], to[1:], strict=True)]
                same = pa.array(text_class(words, at) == part.column("class").to_numpy())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("class", "group", "rows", "copies", "prefixes")), pa.array(sets, pa.binary())],
                                                 ["class", "group", "rows", "copies", "prefixes", "shingles"]).filter(same)

    rows = _rows(docs, key, text)
    texts = (rows.join(members, (rows["print"] == members["print"]) & rows["k"].eqNullSafe(members["k"])).select("class", "group", "rows", "copies", "prefixes", "t")
             .mapInArrow(gather, "class long, group long, rows long, copies long, prefixes array<long>, shingles binary").checkpoint())
    # A class whose least row is repeated has come once for each of those rows.
    texts = texts.where("rows = 1").unionByName(texts.where("rows > 1").dropDuplicates(["class"]))
    weight = F.octet_length("shingles")

    def measured(units: DataFrame, *by: str) -> DataFrame:
        blocks = F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum(weight) / block_bytes)).cast("int")
        return units.groupBy(*by).agg(blocks.alias("blocks"), F.count("*").alias("members"), F.sum(weight).alias("bytes"))

    sizes = measured(texts, "group").checkpoint()
    total = sizes.where("blocks = 1").agg(F.sum("bytes")).first()[0] or 0
    packs = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / PACK_BYTES))
    whole = (texts.join(sizes.where("blocks = 1"), "group")
             .select(F.pmod(F.xxhash64("group"), F.lit(packs)).alias("pack"), F.col("group").alias("unit"), F.lit(_WHOLE).alias("tree"),
                     *[F.lit(0).alias(c) for c in ("low", "high", "block")], "class", "copies", "prefixes", "shingles"))
    nodes = texts.join(sizes.where("blocks > 1").select("group"), "group").select("*", F.posexplode("prefixes").alias("tree", "unit"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    parts = (nodes.join(measured(nodes, "unit", "tree").where("members > 1"), ["unit", "tree"])
             .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int")).select("*", other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .withColumn("pack", F.xxhash64("unit", "tree", "low", "high")).select(whole.columns))
    links = (whole.unionByName(parts).groupBy("pack")
             .applyInArrow(lambda table: _verify(table, threshold), "class long, linked long, links long").checkpoint())
    roots = components(links.select(F.col("class").alias("a"), F.col("linked").alias("b")))
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    told = (classes.join(counts, "class", "left").join(roots.withColumnRenamed("node", "class"), "class", "left")
            .select("class", F.coalesce("root", "class").alias("root"), "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    told = told.checkpoint()
    firsts = told.groupBy("root").agg(F.min("first").alias("lead"))
    told = told.join(firsts, "root").select("class", "first", "lead", "links").checkpoint()
    return drawn.select("k", "print", "class").join(told, "class", "left").select(
        "k", "print", F.coalesce("first", name).alias("first"), F.coalesce("lead", name).alias("lead"), F.coalesce("links", F.lit(0)).alias("links"))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id",
                      text: str = "text", trees: int = TREES, target_recall: float = TARGET_RECALL,
                      block_rows: int = BLOCK_ROWS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``key, class_id, group_id, links`` for every row of ``docs``.

    ``class_id`` is the least key among documents with the same words, ``group_id`` the least key
    among all documents connected by links, and ``links`` the number of other documents whose
    n-gram sets have a Jaccard similarity of ``threshold`` or more with the document's own.  Texts
    of fewer than ``shingle_words`` words have one n-gram, the whole text.  Null texts and texts
    without a word are like nothing else: their ids are their own key and their links 0.  Rows
    without a key count as documents; they give a class or group its id only if no other row can.
    """
    found = _grouped(docs, threshold, shingle_words, key, text, trees, target_recall, block_rows, block_bytes)
    return found.select(F.col("k").alias(key), F.col("first.k").alias("class_id"), F.col("lead.k").alias("group_id"), "links")


def one_of_each_group(docs: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each group of similar documents the one with the least key.

    Rows without a key come last.  Of rows that repeat both key and text, one stays; rows that only
    share a key have nothing to do with each other.
    """
    groups = _grouped(docs, threshold, SHINGLE_WORDS, key, text, TREES, TARGET_RECALL, BLOCK_ROWS, BLOCK_BYTES)
    own = F.struct(F.col("k").isNull(), "k", "print")
    found = (groups.groupBy("k", "print").agg(F.min("lead").alias("lead"), F.count("*").alias("rows"))
             .select("k", "print", (F.col("lead") < own).alias("gone"), "rows").where("gone OR rows > 1").checkpoint())

    def same(rows: DataFrame) -> Column:
        return docs[key].cast("long").eqNullSafe(rows["k"]) & (F.xxhash64(docs[text]) == rows["print"])

    kept = docs.join(found, same(found), "left_anti").select(docs.columns)
    repeated = found.where("NOT gone")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same(repeated), "left_semi").select(docs.columns).dropDuplicates([key, text]))
