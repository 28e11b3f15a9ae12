"""Writers: Parquet results, delimited part files and named tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _gathered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Bring a partition's rows together, so that it gets a few files and not one from every task.

    The rebalancing exchange still splits a partition that is large.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_result(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a result as Parquet, replacing the previous run's output at ``path``."""
    w = _gathered(df, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def save(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Save a result and return the stored table, with the same columns even if it has no rows."""
    write_result(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions are kept."""
    (_gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _one_line(value: Column) -> Column:
    """Text with line breaks and backslashes escaped, so that a row stays one line."""
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        value = F.replace(value, F.lit(raw), F.lit(escaped))
    return value


def write_delimited(df: DataFrame, path: str, key: str, n_files: int | None = None, sep: str = "\t") -> None:
    """Write ``key<sep>value...`` text lines, each key in one file, each file sorted by key.

    ``n_files`` limits the number of files, and with it the tasks that write.
    Line breaks and backslashes inside a value are written as escapes.
    """
    line = F.concat_ws(sep, *[_one_line(F.col(c).cast("string")) for c in df.columns]).alias("value")
    split = df.repartition(n_files, key) if n_files else df.repartition(key)
    split.sortWithinPartitions(key).select(line).write.mode("overwrite").text(path)


def write_sorted_text(df: DataFrame, path: str, key: str, sep: str = "\t") -> None:
    """Write ``key<sep>value...`` lines globally sorted by key (byte order).

    The sort is range-partitioned across tasks; part files are in key order,
    so reading them in file-name order yields one sorted sequence.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    df.orderBy(key).select(line).write.mode("overwrite").text(path)


def materialize_table(spark: SparkSession, df: DataFrame, database: str, table: str,
                      location: str, bucket_by: str | None = None, buckets: int = 64) -> str:
    """Drop and recreate ``database.table`` from ``df``, stored under ``location/table``.

    The table is registered with an explicit path, so recreating it replaces
    the data at that path even when a catalog from an earlier session is gone.
    With ``bucket_by`` its rows are kept in ``buckets`` files by that column, so
    that joins on the column read them in place, without a shuffle.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("overwrite").format("parquet").option("path", f"{location}/{table}")
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(f"{database}.{table}")
    return f"{database}.{table}"
