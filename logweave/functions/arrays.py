"""Array and pair expressions used by the friend-graph jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import col_of


def array_field(items: Column | str, field: str) -> Column:
    """The ``field`` member of every struct in an array, in order."""
    return F.transform(col_of(items), lambda x: x[field])


def canonical_pair(a: Column | str, b: Column | str) -> Column:
    """An unordered pair as ``struct(hi, lo)``, ordered numerically, larger first."""
    a, b = col_of(a), col_of(b)
    return F.struct(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
