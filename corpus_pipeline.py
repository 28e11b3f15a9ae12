"""From raw documents to token sequences, in stages that can be rerun one by one.

Every stage takes the session, the documents that the stage before it kept and the data folder,
and returns a table; ``run`` stores each result before the next stage reads it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import decontamination, jaccard_join, language_id, line_dedup, piece_sampling
from logweave.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the labelled languages, and those that are null, empty or without a letter."""
    profiles = language_id.learn_profiles(docs.where(~F.coalesce(language_id.held_out(), F.lit(False))))
    return language_id.with_known_language(docs, profiles, min_score=language_id.least_score(docs, profiles))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of repeated runs of lines; a document that loses all its lines goes."""
    count = "removed"
    while count in map(str.lower, docs.columns):
        count += "_"
    cut = line_dedup.without_repeated_runs(docs, count=count).where((F.col(count) == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into a sampled sequence of pieces."""
    return piece_sampling.sample_pieces(docs, piece_sampling.PieceModel(piece_sampling.model_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored as Parquet in the session's shared folder."""
    docs, own = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), work_path(spark, "corpus", uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{own}/{number}")
        docs = spark.read.parquet(f"{own}/{number}")
    return docs
