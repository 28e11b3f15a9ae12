"""Exact search for the vectors with the largest inner products, by KD-trees.

A few planes, fitted to a bounded sample, cut space into cells.  Every vector belongs to one cell,
and each cell keeps the tight bounding box of all its vectors.  Cells are dealt into shards of
bounded size, and a shard becomes a KD-tree: each node splits its vectors at the median of the
widest dimension and keeps their tight bounding box.  A query visits nodes in order of the largest
inner product that their box allows and stops when that is below the k-th best it knows.

Every query first searches one shard of its most promising cell.  The k-th score found there goes
with it to those other cells whose boxes can still beat it; the rest of the shards never see it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import ensure_checkpoint_dir

SHARD_ROWS = 16384
#: Queries that share one copy of a shard; they are streamed past its tree.
QUERY_ROWS = 65536
LEAF_ROWS = 256
#: Cells are cut by at most this many planes in a row, fitted to about so many vectors per cell.
CELL_DEPTH = 10
CELL_SAMPLE = 32
_EXACT = float(1 << 53)
_SHARD = ("width", "cell", "slice", "copy")


def quantized(vector: Column, levels: int = 256) -> Column:
    """floor(levels * x) of every component, as long; null if the vector is null, empty or holds a null, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) > 0) & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * levels)))


class KDTree:
    """A KD-tree over integer vectors that answers inner-product queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.nodes: list[tuple[int, int, int, int]] = []  # rows from, to; left and right child or -1
        self.lows, self.highs = [], []
        self.leaf_rows = leaf_rows
        order = np.arange(len(ids))
        self._split(vectors, order, 0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.lows, self.highs = np.array(self.lows), np.array(self.highs)

    def _split(self, vectors: np.ndarray, order: np.ndarray, start: int, end: int) -> int:
        own, rows = len(self.nodes), vectors[order[start:end]]
        low, high = rows.min(axis=0), rows.max(axis=0)
        self.lows.append(low)
        self.highs.append(high)
        self.nodes.append((start, end, -1, -1))
        widest = int((high - low).argmax())
        if end - start > self.leaf_rows and high[widest] > low[widest]:
            half = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows[:, widest], half)]
            left = self._split(vectors, order, start, start + half)
            self.nodes[own] = (start, end, left, self._split(vectors, order, start + half, end))
        return own

    def search(self, key: int, query: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """The k best (score, id) other than ``key``, ties to the smaller id; scores below ``floor`` may be left out."""
        bounds = np.where(query > 0, self.highs, self.lows) @ query
        best: list[tuple[float, int]] = []  # a heap of (score, -id): the worst comes first
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < (best[0][0] if len(best) == k else floor):
                break
            start, end, left, right = self.nodes[node]
            if left >= 0:
                heapq.heappush(queue, (-bounds[left], left))
                heapq.heappush(queue, (-bounds[right], right))
                continue
            scores, ids = self.vectors[start:end] @ query, self.ids[start:end]
            near = np.flatnonzero((scores >= (max(floor, best[0][0]) if len(best) == k else floor)) & (ids != key))
            if len(near) > k:
                near = near[np.lexsort((ids[near], -scores[near]))[:k]]
            for i in near:
                found = (scores[i], -int(ids[i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return [(s, -i) for s, i in best]


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors of one length as rows."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


class Cells:
    """Planes that cut space into 2 ** depth cells, and the boxes around the vectors of each cell."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axes, self.cuts = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
        at = np.zeros(len(sample), np.int64)
        for node in range(len(self.axes)):
            here = np.flatnonzero(at == node)
            if len(here):
                rows = sample[here]
                self.axes[node] = axis = int((rows.max(axis=0) - rows.min(axis=0)).argmax())
                self.cuts[node] = np.median(rows[:, axis])
                at[here] = 2 * node + 1 + (rows[:, axis] > self.cuts[node])
        self.numbers, self.lows, self.highs = np.zeros(0, np.int64), sample[:0], sample[:0]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        node, row = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        for _ in range(self.depth):
            node = 2 * node + 1 + (vectors[row, self.axes[node]] > self.cuts[node])
        return node - len(self.axes)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query (row) can reach in each cell of ``numbers``."""
        return np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T


def _boxes(cells: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> pa.RecordBatch:
    """One row for each cell: the box around all boxes given for it."""
    order = np.argsort(cells, kind="stable")
    numbers, starts = np.unique(cells[order], return_index=True)
    lows, highs = (f.reduceat(x[order], starts, axis=0) for f, x in ((np.minimum, lows), (np.maximum, highs)))
    return pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(list(x.astype(np.int64)), pa.list_(pa.int64())) for x in (lows, highs))], ["cell", "low", "high"])


def _fit_cells(rows: DataFrame, depth: int, width: int, kind: type) -> Cells:
    """Cells for the vectors of length ``width`` in ``rows`` (``id, v, width``), with boxes around all of them."""
    usual = rows.where(F.col("width") == width)
    step = max(1, usual.count() // (CELL_SAMPLE << depth))
    sample = usual.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(step)) == 0).select("v").toArrow()
    cells = Cells(_matrix(sample.column("v").combine_chunks(), width, kind), depth)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("v"), width, kind)
                parts = [(cells.of(vectors), vectors, vectors)] + ([known] if known else [])
                known = _arrays(_boxes(*map(np.concatenate, zip(*parts, strict=True))))
        if known:
            yield _boxes(*known)

    def _arrays(boxes: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low, high = (boxes.column(c) for c in ("low", "high"))
        return boxes.column("cell").to_numpy(), _matrix(low, width, kind), _matrix(high, width, kind)

    schema = "cell long, low array<long>, high array<long>"
    boxes = (usual.select("v").mapInArrow(measure, schema).groupBy("cell")
             .applyInArrow(lambda table: pa.Table.from_batches([_boxes(*_arrays(table))]), schema).toArrow())
    cells.numbers, cells.lows, cells.highs = _arrays(boxes)
    return cells


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], bool, pa.RecordBatch]]:
    """Cut a sorted batch into its shards' vectors and queries."""
    columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in (*_SHARD, "asked")]
    change = np.zeros(max(0, batch.num_rows - 1), bool)
    for column in columns:
        change |= column[1:] != column[:-1]
    cuts = [0, *(np.flatnonzero(change) + 1), batch.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        if end > start:
            *shard, asked = (c[start] for c in columns)
            yield tuple(map(int, shard)), bool(asked), batch.slice(start, end - start)


def _search(k: int, kind: type, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the tree of each shard once its vectors are read, then stream the queries that follow them."""
    current, parts, tree = None, [], None
    for batch in batches:
        for shard, asked, rows in _runs(batch):
            if shard != current:
                current, parts, tree = shard, [], None
            ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("v"), shard[0], kind)
            if not asked:
                parts.append((ids, vectors))
                continue
            if parts:
                tree, parts = KDTree(*map(np.concatenate, zip(*parts, strict=True))), []
            if tree:
                floors = rows.column("floor").to_numpy()
                found = [(i, x, int(s)) for i, q, floor in zip(ids, vectors, floors, strict=True) for s, x in tree.search(i, q, k, floor)]
                columns = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "vector", shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id, rank, key, score``: for each query row the k other rows of largest inner product.

    ``vector`` holds arrays of long.  Ties go to the smaller key.  Rows with a null key, or with a null
    or empty vector, take no part; vectors of different length are not compared, and only those of the commonest
    length are cut into cells.  Rows that repeat a key count as one, the one with the largest
    vector.  A task holds one shard at a time, however many queries visit it; a shard is copied
    for every ``query_rows`` queries that visit it, so that several tasks share them.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
            .where("id IS NOT NULL AND v IS NOT NULL")
            .groupBy("id").agg(F.max(F.struct("v", "q")).alias("r")).select("id", "r.v", "r.q", F.size("r.v").alias("width"))
            .where("width > 0").checkpoint())
    peak = F.max(F.array_max(F.transform("v", lambda x: F.abs(x.cast("double")))))
    total, usual, widest, peak = rows.agg(F.count("*"), F.mode("width"), F.max("width"), peak).first()
    if not total:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key), F.col("id").alias("score"))
    # Floating point while every inner product stays exact in it, else 64-bit integers.
    kind = np.float64 if peak**2 * widest < _EXACT else np.int64
    cells = _fit_cells(rows, min(CELL_DEPTH, max(0, math.ceil(math.log2(total / shard_rows)))), usual, kind)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.zeros(batch.num_rows, np.int64)
            here = np.flatnonzero(batch.column("width").to_numpy() == usual)
            own[here] = cells.of(_matrix(batch.column("v").take(pa.array(here)), usual, kind))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], [*batch.schema.names, "cell"])

    def route(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        """Each query once for its most promising cell (``home``), or for every cell that can beat its floor."""
        for batch in batches:
            here = np.flatnonzero(batch.column("width").to_numpy() == usual)
            others = np.setdiff1d(np.arange(batch.num_rows), here)
            bounds = cells.bounds(_matrix(batch.column("v").take(pa.array(here)), usual, kind))
            home = bounds.argmax(axis=1)
            floors = batch.column("floor").to_numpy()[here]
            query, cell = (np.arange(len(here)), home) if first else np.nonzero(bounds >= floors[:, None])
            taken = batch.take(pa.array(np.concatenate([here[query], others])))
            number = np.concatenate([cells.numbers[cell], np.zeros(len(others), np.int64)])
            is_home = np.concatenate([cell == home[query], np.ones(len(others), bool)])
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(number), pa.array(is_home)], [*taken.schema.names, "cell", "home"])

    placed = rows.select("id", "v", "width").mapInArrow(place, "id long, v array<long>, width int, cell long").checkpoint()
    sizes = placed.groupBy("width", "cell").agg(F.ceil(F.count("*") / shard_rows).alias("slices")).checkpoint()
    own_slice = F.pmod(F.xxhash64("id"), "slices")
    stored = placed.join(sizes, ["width", "cell"]).select("id", "v", "width", "cell", own_slice.alias("slice"))

    def visits(asked: DataFrame, first: bool) -> DataFrame:
        routed = asked.mapInArrow(lambda batches: route(batches, first), "id long, v array<long>, width int, floor double, cell long, home boolean")
        each = own_slice if first else F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
        found = routed.join(sizes, ["width", "cell"]).select("*", each.alias("slice"))
        return found if first else found.where(~(F.col("home") & (F.col("slice") == own_slice)))

    def searched(asked: DataFrame) -> DataFrame:
        asked = asked.select("id", "v", "width", "cell", "slice", "floor").checkpoint()
        shard = ["width", "cell", "slice"]
        crowds = asked.groupBy(shard).agg(F.ceil(F.count("*") / query_rows).alias("copies"))
        data = stored.join(crowds, shard).select("id", "v", *shard, F.lit(0.0).alias("floor"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), F.lit(False).alias("asked"))
        queries = asked.join(crowds, shard).select("id", "v", *shard, "floor", F.pmod(F.xxhash64("id", F.lit("copy")), "copies").alias("copy"), F.lit(True).alias("asked"))
        return (data.unionByName(queries).repartition(*_SHARD).sortWithinPartitions(*_SHARD, "asked")
                .mapInArrow(lambda batches: _search(k, kind, batches), "query_id long, id long, score long"))

    queries = rows.where("q").select("id", "v", "width")
    lowest = F.lit(float("-inf"))
    first = searched(visits(queries.withColumn("floor", lowest), True)).checkpoint()
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))
    rest = queries.join(floors, "id", "left").select("id", "v", "width", F.coalesce("floor", lowest).alias("floor"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (first.unionByName(searched(visits(rest, False))).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
