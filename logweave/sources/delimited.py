"""Positional delimited text and literal tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import strict_bigint, strict_int


def parse_delimited(lines: DataFrame, schema: T.StructType | str, sep: str = " ",
                    keep: list[str] | None = None) -> DataFrame:
    """Split each ``line`` on every single ``sep`` into the named, typed fields of ``schema``.

    Quoting is not interpreted.  Missing fields are NULL and fields after the
    last one are dropped; integer fields take an optional minus sign and
    digits (anything else is NULL), other types use ``try_cast``.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    parts = F.split(F.col("line"), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, T.LongType):
            c = strict_bigint(raw)
        elif isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            c = strict_int(raw).cast(field.dataType)
        elif isinstance(field.dataType, T.StringType):
            c = raw
        else:
            c = raw.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return lines.select(*(keep or []), *cols)


def inline_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table from literal rows (for parameters such as request lists)."""
    return spark.createDataFrame(rows, schema)
