"""Duplicate audit: total rows against distinct records of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_audit(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``n_rows`` and ``n_distinct`` (distinct over ``keys``, all columns if None).

    Counted with one grouped aggregate over the keys (partial counts in each
    task) and a global sum, so no single task sees every row.
    """
    keys = keys or df.columns
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
