"""Jobs that run user-supplied logic: row functions, a per-client fold and scripted word count."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.custom import flat_map_rows, map_rows, reduce_groups, script_command, script_transform
from logweave.sources.access_log import access_log, distinct_hits, parsed_lines
from logweave.sources.tables import read_table

CLIENT_PROFILE_SCHEMA = ("ip string, hits long, bytes long, errors long, "
                         "first_ts timestamp_ntz, last_ts timestamp_ntz")


def fold_many_clients(pdf: pd.DataFrame) -> pd.DataFrame:
    """The same fold over a batch holding many clients: one partial profile per client."""
    rows = pdf.assign(bytes=pdf["bytes"].fillna(0), error=pdf["status"].between(400, 599))
    out = rows.groupby("ip", sort=False, dropna=False).agg(
        hits=("ip", "size"), bytes=("bytes", "sum"), errors=("error", "sum"),
        first_ts=("ts", "min"), last_ts=("ts", "max")).reset_index()
    return out.astype({"hits": "int64", "bytes": "int64", "errors": "int64"})


def combine_many_clients(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge partial profiles of many clients: one row per client."""
    out = pdf.groupby("ip", sort=False, dropna=False).agg(
        hits=("hits", "sum"), bytes=("bytes", "sum"), errors=("errors", "sum"),
        first_ts=("first_ts", "min"), last_ts=("last_ts", "max")).reset_index()
    return out.astype({"hits": "int64", "bytes": "int64", "errors": "int64"})


def custom_group_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every client's valid log rows with a user function (salted pre-fold)."""
    log = access_log(read_table(spark, data_dir, "access_lines")).filter("is_valid")
    rows = log.select("ip", "ts", "status", "bytes", "log_file", "line_no")
    return reduce_groups(rows, ["ip"], fold_many_clients, CLIENT_PROFILE_SCHEMA,
                         combine=combine_many_clients, fold_handles_many_keys=True,
                         combine_handles_many_keys=True)


def page_and_query(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per path: the page before the first ``?``, and the query after it."""
    parts = rows["path"].str.split("?", n=1)
    return pd.DataFrame({"page": parts.str[0], "query": parts.str[1]})


def query_parameters(rows: pd.DataFrame) -> pd.DataFrame:
    """Any number of rows per query: the names of its parameters."""
    pieces = rows.assign(parameter=rows["query"].str.split("&")).explode("parameter", ignore_index=True).dropna(subset="parameter")
    pieces["parameter"] = pieces["parameter"].str.split("=", n=1).str[0]
    return pieces.loc[pieces["parameter"] != "", ["page", "parameter"]]


def custom_row_functions(spark: SparkSession, data_dir: str,
                         one: Callable[[pd.DataFrame], pd.DataFrame] = page_and_query, one_schema: str = "page string, query string",
                         many: Callable[[pd.DataFrame], pd.DataFrame] = query_parameters,
                         many_schema: str = "page string, parameter string") -> DataFrame:
    """Run a user's two row functions over the paths of the log and count their distinct results.

    ``one`` gives a row for each path, ``many`` any number of rows for each of those;
    both take and return batches of rows.
    """
    log = parsed_lines(read_table(spark, data_dir, "access_lines")).filter(F.col("path").isNotNull())
    results = flat_map_rows(map_rows(distinct_hits(log, "path"), one, one_schema), many, many_schema)
    return results.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("n"))


def scripted_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count of the event lines by the bundled mapper and reducer scripts."""
    lines = read_table(spark, data_dir, "event_lines")
    reducer = script_command(spark, "word_reducer.py")
    out = script_transform(lines, "line", script_command(spark, "word_mapper.py"), reducer, value_type="BIGINT", combiner=reducer)
    return out.select(F.col("key").alias("word"), F.col("value").alias("n"))
