"""The corpus operators applied to whole tables of a data folder.

Every function takes a session and the folder that holds ``documents.parquet`` and its companions,
and returns the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import decontamination, jaccard_join, language_id, license_scan, line_dedup, piece_sampling, quality, secret_scan, sharding, vector_search


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds."""
    return language_id.label_languages(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding the five others with the largest inner product of quantized components."""
    rows = table(spark, folder, "embeddings").select("vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.top_inner_products(rows, F.col("vec_id") % 50 == 0)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of equal texts, its group of similar ones, and its number of links."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents that all hold the sources in the corpus's proportions."""
    return sharding.mixture_shards(table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled, reproducible and lossless segmentation of every document."""
    return piece_sampling.sample_pieces(table(spark, folder, "documents"), piece_sampling.PieceModel(piece_sampling.model_path()))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passages of the benchmark, few edits allowed."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines: key, text, and lines removed."""
    return line_dedup.without_repeated_runs(table(spark, folder, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, weak candidates only beside a complementary part."""
    return secret_scan.scan_secrets(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
