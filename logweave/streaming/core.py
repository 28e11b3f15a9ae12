"""Shared pieces of the streaming jobs: sources, runs and idempotent batch writes.

The jobs keep no state between batches but their output tables:

1. read the raw table's files as a stream (new files are new input);
2. in ``foreachBatch``, store what the batch adds under its own ``batch_id``
   partition, which a retry replaces, so a replayed batch never counts twice.
   Where input can repeat, :func:`store_new_rows` compares the batch with the
   stored rows of the days it touches, and with no others;
3. results by day are computed again for those days and replace the earlier
   ones (:func:`replace_days`), so the result table is right after every batch
   for any reader;
4. results without a day lie in partitions by a hash of their key; a batch is
   merged into those partitions that it touches (:func:`merge_batch`), so these
   tables too are right after every batch for any reader.

Progress lives in the checkpoint folder; a stopped query restarted on the same
checkpoint resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.operators.relational import days_of, on_days
from logweave.sinks import write_partitions
from logweave.sources.tables import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of arriving Parquet files.

    ``data_dir/name.parquet`` may be one file or a folder of part files; new
    files added to it later are picked up as new input.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's rows under ``batch_id``, replacing them on a retry."""
    write_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, [*(partition_by or []), "batch_id"])


# A task keeps its rows in memory while it compares them.
ROWS_PER_TASK = 100_000


def _distinct_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Every row once, where copies are known to share ``key``.

    Rows are dealt out by their key first, to as many tasks as their number asks for.  A plain
    ``distinct()`` also drops copies where rows are read, and holds a file's whole split for that.
    """
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, *key).distinct()


def store_new_rows(batch: DataFrame, path: str, batch_id: int, key: list[str], day: str) -> list[str | None]:
    """Store the rows of a batch that no earlier batch has brought; returns the days it touches.

    Copies of a row are alike in every column, so they lie in the same day's partition.
    """
    days = days_of(batch, day)
    earlier = read_batches(batch.sparkSession, path, batch.schema).filter(on_days(day, days) & (F.col("batch_id") < batch_id))
    write_batch(_distinct_rows(batch, key).join(earlier.select(*key), key, "left_anti"), path, batch_id, [day])
    return days


def replace_days(result: DataFrame, path: str, days: list[str]) -> None:
    """Put the result of ``days`` in place of what the table held for them, also where nothing is left."""
    result = result.persist()
    write_partitions(result, path, ["day"])
    for day in set(days) - set(days_of(result, "day")):
        result.limit(0).drop("day").write.mode("overwrite").parquet(f"{path}/day={day}")
    result.unpersist()


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None, available_now: bool = True,
                        output_mode: str = "append") -> None:
    """Run ``handler`` on each micro-batch; with ``available_now`` stop once caught up."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read an output table of batch partitions; an absent table reads as empty."""
    empty = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    return spark.read.schema(empty.schema).parquet(path) if _is_dir(spark, path) else empty


def read_days(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a table whose parts are replaced; before the first row it is empty."""
    return spark.read.schema(schema).parquet(path) if _is_dir(spark, path) else spark.createDataFrame([], schema)


def merge_batch(new: DataFrame, path: str, batch_id: int, key: list[str], merge: Callable[[DataFrame], DataFrame],
                buckets: int = 64) -> None:
    """Merge a batch's rows into a table without days, rewriting only the parts that it touches.

    ``merge`` brings rows that share a ``key`` together and keeps their columns.  Rows are
    partitioned by a hash of their key.  Each part remembers the last batch merged into it, so that
    a retry after half of the parts were replaced merges the batch into the others only.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    new = new.withColumns({"bucket": bucket, "batch_id": F.lit(batch_id).cast("bigint")}).persist()
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    stored = read_days(new.sparkSession, path, new.schema).filter(F.col("bucket").isin(touched))
    done = [r["bucket"] for r in stored.filter(F.col("batch_id") >= batch_id).select("bucket").distinct().collect()]
    if len(done) < len(touched):
        rows = stored.unionByName(new).filter(~F.col("bucket").isin(done)).drop("bucket", "batch_id")
        write_partitions(merge(rows).withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "bucket": bucket}), path, ["bucket"])
    new.unpersist()
