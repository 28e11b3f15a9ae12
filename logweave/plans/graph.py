"""Friend-graph jobs over the ``friend_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import graph, triangles
from logweave.session import job_path
from logweave.sinks import save, write_result
from logweave.sources.graph import friend_edges, parse_adjacency
from logweave.sources.tables import read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adjacency(read_table(spark, data_dir, "friend_lines"))


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).filter("is_valid").select("graph_file", "line_no", "user_id", "friends")


def ingest_friend_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Write the parsed graph table and a quarantine of rejected lines."""
    out_dir = out_dir or job_path(spark, data_dir, "graph")
    parsed = _parsed(spark, data_dir)
    table, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"
    write_result(parsed.filter("is_valid").select("graph_file", "line_no", "user_id", "friends"), table)
    write_result(parsed.filter("not is_valid").select("graph_file", "line_no", "line"), quarantine)
    return {"table": table, "quarantine": quarantine}


def friend_graph_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(ingest_friend_graph(spark, data_dir)["table"])


def top_mutual_friend_pairs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                k: int = 10) -> str:
    path = out_dir or job_path(spark, data_dir, "results", "top_mutual_friend_pairs")
    write_result(graph.top_mutual_friend_pairs(friend_edges(_lists(spark, data_dir)), k), path)
    return path


def top_mutual_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    path = top_mutual_friend_pairs_job(spark, data_dir)
    return spark.read.parquet(path).orderBy(F.col("mutual").desc(), "id_hi", "id_lo")


def mutual_friend_counts(spark: SparkSession, data_dir: str, min_mutual: int = 2) -> DataFrame:
    """Write the pair table (pairs with at least ``min_mutual`` mutual friends) and return it."""
    path = job_path(spark, data_dir, "graph", "mutual_friend_counts")
    write_result(graph.mutual_friend_counts(friend_edges(_lists(spark, data_dir)), min_mutual), path)
    return spark.read.parquet(path)


def mutual_pairs_not_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.mutual_pairs_not_friends(friend_edges(_lists(spark, data_dir)))


def friend_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.friend_degree_distribution(_lists(spark, data_dir))


def top_hub_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.top_hub_owners(_lists(spark, data_dir))


def friend_mask_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.friend_mask_histogram(_lists(spark, data_dir))


def friend_graph_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = _lists(spark, data_dir)
    return graph.friend_graph_asymmetry(lists, friend_edges(lists))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = _lists(spark, data_dir)
    return graph.friend_components(lists, friend_edges(lists))


def approx_top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.approx_top_mutual_pairs(friend_edges(_lists(spark, data_dir)))


def friend_suggestions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of people each user may know, and return it."""
    return save(graph.friend_suggestions(friend_edges(_lists(spark, data_dir))),
                out_dir or job_path(spark, data_dir, "graph", "friend_suggestions"))


def friend_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = _lists(spark, data_dir)
    return graph.friend_influence(lists, friend_edges(lists))


def friend_triangles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of how closely each user's friends know one another, and return it."""
    lists = _lists(spark, data_dir)
    return save(triangles.friend_triangles(lists, friend_edges(lists)), out_dir or job_path(spark, data_dir, "graph", "friend_triangles"))
