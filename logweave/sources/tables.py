"""Declared schemas of the raw input tables and a reader for them.

Inputs arrive as Parquet tables of unparsed text (one row per physical line)
plus a log of keyed cell writes and two request lists.  Reading with a
declared schema avoids schema inference and keeps the scan's ReadSchema to the
columns a job uses.  The line tables can also be folders of plain text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCESS_LINES = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

EVENT_LINES = T.StructType([
    T.StructField("event_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FRIEND_LINES = T.StructType([
    T.StructField("graph_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CELL_PUTS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

LOOKUP_KEYS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("row_key", T.StringType()),
])

RANGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("from_day", T.StringType()),
    T.StructField("to_day", T.StringType()),
])

SCHEMAS = {
    "access_lines": ACCESS_LINES,
    "event_lines": EVENT_LINES,
    "friend_lines": FRIEND_LINES,
    "cell_puts": CELL_PUTS,
    "lookup_keys": LOOKUP_KEYS,
    "range_requests": RANGE_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw input tables with its declared schema.

    With the setting ``spark.logweave.lineFormat`` at ``text``, the tables of
    lines are folders of text files instead: ``<data_dir>/access_lines/`` and so on.

    Rows are parsed by the task that reads them.  Where a table arrives in fewer
    splits than there are cores, the setting ``spark.logweave.readPartitions``
    deals its rows out to that many tasks first.
    """
    schema = SCHEMAS[name]
    if "line" in schema.names and spark.conf.get("spark.logweave.lineFormat", "parquet") == "text":
        rows = read_lines(spark, f"{data_dir.rstrip('/')}/{name}", schema.names[0])
    else:
        rows = spark.read.schema(schema).parquet(table_path(data_dir, name))
    tasks = spark.conf.get("spark.logweave.readPartitions", None)
    return rows.repartition(int(tasks), *rows.columns[:2]) if tasks else rows


# Splits of a file start at least this many bytes apart, and a task reads fewer than 2^33 rows.
SPLIT_SPACING_BITS = 12
ROW_BITS = 33


def _absolute_path(spark: SparkSession, folder: str) -> str:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(path).toUri().getPath().rstrip("/")


def read_lines(spark: SparkSession, folder: str, file_column: str = "log_file") -> DataFrame:
    """The lines of all text files below ``folder``: their file, ``line_no`` and ``line``.

    A line ends at a line feed, a carriage return, or the two together.  The file
    column holds the path below ``folder``.  ``line_no`` rises with the position in
    the file without being gapless: it joins the start of the split that holds the
    line and the row's place in the task, so that a large file needs no sort and no
    single reader.
    """
    uri_path = F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
    split = F.shiftright("_metadata.file_block_start", SPLIT_SPACING_BITS)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.substring(path, len(_absolute_path(spark, folder)) + 2, 1 << 30).alias(file_column),
        F.shiftleft(split, ROW_BITS).bitwiseOR(row).alias("line_no"),
        F.col("value").alias("line"),
    )
