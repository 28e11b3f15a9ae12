"""Word frequencies: whitespace-separated tokens, case and punctuation kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import tokens


def word_count(df: DataFrame, column: str = "line") -> DataFrame:
    """One row per distinct token of ``column`` with its number of occurrences.

    Tokens are maximal runs of non-ASCII-white-space characters.  Counting is
    a grouped count with partial aggregation, so frequent words are combined
    inside each task before the shuffle.
    """
    words = df.select(F.explode(tokens(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
