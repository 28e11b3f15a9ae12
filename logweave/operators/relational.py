"""Small relational building blocks shared by the jobs.

Each is a thin, named use of a Spark built-in so that jobs read as the
analysis they perform: projections and predicates, the three join shapes the
jobs use, grouped counts and sums, a share of a total, and top-k.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def project(df: DataFrame, exprs: Sequence[Column | str]) -> DataFrame:
    return df.select(*exprs)


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Case-sensitive prefix test; NULL never passes."""
    return df.filter(F.col(column).startswith(prefix))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.filter(F.col(column).isin(list(values)))


def filter_compare(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Filter by a Column or by SQL text such as ``"age > 3"``."""
    return df.filter(predicate)


def filter_day_range(df: DataFrame, start, end=None, column: str = "day") -> DataFrame:
    """Inclusive day range; ``end=None`` means no end."""
    c = F.col(column)
    cond = c >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("date"))
    return df.filter(cond)


def days_of(df: DataFrame, *days: Column | str) -> list[str | None]:
    """The distinct days, as text, that the given date columns hold; ``None`` stands for rows without a day."""
    texts = [(F.col(d) if isinstance(d, str) else d).cast("string") for d in days]
    return [r[0] for r in df.select(F.explode(F.array(*texts))).distinct().collect()]


def on_days(column: str, days: list[str | None]) -> Column:
    """Rows of the given days; a partition filter where ``column`` is one."""
    known = F.col(column).cast("string").isin([d for d in days if d is not None])
    return known | F.col(column).isNull() if None in days else known


def filter_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def handle_malformed(df: DataFrame, on_malformed: str = "drop", flag: str = "is_valid") -> DataFrame:
    """``drop`` skips invalid rows; ``fail`` raises on the first; ``keep`` keeps all."""
    if on_malformed == "drop":
        return df.filter(F.col(flag))
    if on_malformed == "fail":
        return df.filter(F.when(F.col(flag), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed input line: "), F.col("line")))))
    if on_malformed == "keep":
        return df
    raise ValueError(f"unknown on_malformed mode {on_malformed!r}")


def left_join(a: DataFrame, b: DataFrame, key) -> DataFrame:
    return a.join(b, key, "left")


def anti_join(a: DataFrame, b: DataFrame, key) -> DataFrame:
    return a.join(b, key, "left_anti")


def semi_join(a: DataFrame, b: DataFrame, key) -> DataFrame:
    """Rows of ``a`` whose key is in ``b``."""
    return a.join(b, key, "left_semi")


def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys, column: str, name: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(F.coalesce(F.col(column), F.lit(0))).alias(name or column))


def count_if_by(df: DataFrame, keys, predicate: Column, name: str = "n") -> DataFrame:
    """Conditional count that keeps groups with zero matches."""
    return df.groupBy(*keys).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols).distinct()


def count_distinct_keys(df: DataFrame, cols, name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct key tuples (NULL fields included as values)."""
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias(name))


def histogram_by(df: DataFrame, key: str, column: str, name: str = "histogram") -> DataFrame:
    """Per key, a map from each value of ``column`` to its count.

    Counts are aggregated by (key, value) first, so the map is built from one
    row per distinct value rather than from the raw rows.
    """
    counts = df.groupBy(key, column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(column), F.col("_n")))).alias(name))


def share_of_total(df: DataFrame, column: str, name: str = "share", partition_by=()) -> DataFrame:
    """Divide each value by the total of the column (per partition if given).

    The total is a grouped aggregate joined back on the partition keys, or a
    scalar subquery for the whole column, rather than an unpartitioned window
    that would pull every row into one task.
    """
    if partition_by:
        totals = df.groupBy(*partition_by).agg(F.sum(column).alias("_total"))
        out = df.join(totals, list(partition_by))
        return out.withColumn(name, F.try_divide(F.col(column).cast("double"), F.col("_total"))).drop("_total")
    total = df.agg(F.sum(column)).scalar()
    return df.withColumn(name, F.try_divide(F.col(column).cast("double"), total))


def sort_rows(df: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    return df.orderBy(F.col(column).asc() if ascending else F.col(column).desc())


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest metric, ties by keys ascending.

    ``orderBy().limit()`` plans as a per-partition bounded top-k followed by a
    merge of at most k rows per partition.
    """
    return df.orderBy(F.col(metric).desc(), *[F.col(c).asc() for c in keys]).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], metric: str, keys: Sequence[str],
                    k: int, rank_name: str = "rank") -> DataFrame:
    """Ranks 1..k within each group (metric descending, ties by keys ascending).

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most k rows per group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(F.col(metric).desc(), *[F.col(c).asc() for c in keys])
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def sort_in_partitions(df: DataFrame, key: str, n: int) -> DataFrame:
    """Hash-split by key into ``n`` parts and sort each part by key."""
    return df.repartition(n, key).sortWithinPartitions(key)
