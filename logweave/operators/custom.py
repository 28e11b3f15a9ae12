"""User-supplied logic in the shapes the jobs accept.

* :func:`map_rows` - one row in, one row out (Arrow batches through pandas);
* :func:`flat_map_rows` - one row in, zero or more out (``mapInPandas``);
* :func:`reduce_groups` - fold all rows of a key (``applyInPandas``), with an
  optional map-side pre-fold so that a key holding a large share of the rows
  is folded by many tasks and only partial results meet;
* :func:`script_transform` - the user's own line-in, line-out executables on
  each side of a shuffle that groups and sorts by key (SQL ``TRANSFORM``).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ship_by_value(*fns) -> None:
    """Serialize the modules of library-defined functions by value.

    Functions are normally sent to executors by module and name, which needs
    the package installed there; pickling this package's modules by value
    lets the jobs run when only the driver has it.  Functions from other
    modules (the user's own) are left as they are.
    """
    for fn in fns:
        module = sys.modules.get(getattr(fn, "__module__", None) or "")
        if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
            cloudpickle.register_pickle_by_value(module)


def _without_values(out: pd.DataFrame) -> pd.DataFrame:
    """Columns that hold no value in a batch as plain nulls, which fit every declared type.

    pandas makes such a column one of floating-point numbers, whatever it holds in other batches.
    """
    empty = [c for c in out.columns if out[c].isna().all()]
    return out.assign(**{c: pd.Series([None] * len(out), index=out.index, dtype=object) for c in empty})


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Apply ``fn`` to Arrow batches; it must return one output row per input row."""
    _ship_by_value(fn)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("map_rows function must return one row per input row")
            yield _without_values(out)

    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Apply ``fn`` to Arrow batches; it may return any number of rows."""
    _ship_by_value(fn)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _without_values(fn(batch))

    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], fold: Callable[[pd.DataFrame], pd.DataFrame],
                  schema, combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  fold_handles_many_keys: bool = False, combine_handles_many_keys: bool = False) -> DataFrame:
    """Fold every group of ``keys`` with a user function.

    Without ``combine`` each whole group is handed to ``fold`` in one task (a
    group must fit in that task's memory).  With ``combine`` - a function that
    merges partial results of ``fold`` into one, with the same output schema -
    every task first folds the rows of each key found in each of its Arrow
    batches (a map-side combine), and only those partial results are shuffled
    and combined per key.  A key that holds a large share of all rows is then
    folded by every task that reads its rows, never gathered in one place.
    With ``fold_handles_many_keys`` the map-side ``fold`` receives a whole
    Arrow batch holding many keys and returns one partial row per key (for
    example a pandas ``groupby``), which saves a Python call per key.  With
    ``combine_handles_many_keys`` the partial rows are hash-partitioned and
    sorted by key and ``combine`` receives batches of whole keys (a key's rows
    that reach the end of a batch are carried into the next one), returning
    one row per key.
    """
    keys = list(keys)
    _ship_by_value(fold, combine)
    if combine is None:
        return df.groupBy(*keys).applyInPandas(fold, schema)

    def fold_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            if fold_handles_many_keys:
                yield fold(batch)
            else:
                parts = [fold(g) for _, g in batch.groupby(keys, sort=False, dropna=False)]
                yield pd.concat(parts, ignore_index=True)

    partial = df.mapInPandas(fold_batches, schema)
    if not combine_handles_many_keys:
        return partial.groupBy(*keys).applyInPandas(combine, schema)

    def combine_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if not len(batch):
                continue
            group = batch.groupby(keys, sort=False, dropna=False).ngroup()
            last = group == group.iloc[-1]
            carry = batch[last]
            done = batch[~last]
            if len(done):
                yield combine(done)
        if carry is not None and len(carry):
            yield combine(carry)

    ordered = partial.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(combine_sorted, schema)


def script_transform(df: DataFrame, column: str, mapper: str, reducer: str, key_type: str = "STRING",
                     value_type: str = "STRING", combiner: str | None = None) -> DataFrame:
    """Run ``mapper`` on every line, group and sort its output by key, run ``reducer``.

    ``mapper`` and ``reducer`` are shell commands reading tab-separated lines on
    standard input and writing ``key<TAB>value`` lines.  Between them the rows
    are clustered by key (hash-partitioned and sorted within each partition),
    so a reducer sees each key's lines together and in order.

    ``combiner``, a command of the same kind, runs on each task's own lines before they are
    shuffled, so that a very frequent key sends one line per task.  A reducer that sums can be
    its own combiner.
    """
    spark = df.sparkSession
    view = f"_script_input_{abs(hash((column, mapper, reducer))) % 10**9}"
    df.select(F.col(column).alias("line")).createOrReplaceTempView(view)
    tabs = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t'"
    mapped = f"SELECT TRANSFORM(line) {tabs} USING '{mapper}' AS (key STRING, value STRING) {tabs} FROM {view}"
    if combiner:
        mapped = (f"SELECT TRANSFORM(key, value) {tabs} USING '{combiner}' AS (key STRING, value STRING) {tabs} "
                  f"FROM ({mapped} SORT BY key) sorted")
    return spark.sql(f"""
        SELECT TRANSFORM(key, value) {tabs} USING '{reducer}'
               AS (key {key_type}, value {value_type}) {tabs}
        FROM ({mapped} CLUSTER BY key) mapped
    """)


def script_command(spark, script_name: str) -> str:
    """Shell command running one of the bundled scripts on the executors.

    The script is shipped to every executor with ``addFile`` and run by name
    with the Python the session uses for its workers.
    """
    import os
    from importlib import resources

    path = str(resources.files("logweave.operators") / "scripts" / script_name)
    added = {os.path.basename(p) for p in spark.sparkContext.listFiles}
    if script_name not in added:
        spark.sparkContext.addFile(path)
    python = (spark.conf.get("spark.pyspark.python", None) or os.environ.get("PYSPARK_PYTHON")
              or sys.executable)
    return f"{python} {script_name}"
