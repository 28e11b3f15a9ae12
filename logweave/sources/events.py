"""User-event ingest: tab-separated ``user_id, epoch_seconds, url`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import evaluate_once, strict_bigint
from logweave.functions.time import epoch_day
from logweave.functions.url import site_domain

EVENT_COLUMNS = ["event_file", "line_no", "user_id", "epoch_s", "url"]


def parse_user_events(lines: DataFrame) -> DataFrame:
    """One row per input row: user id, epoch seconds and URL by position.

    The line is split on tabs after dropping trailing empty fields, so an empty
    or all-tab line has no fields.  Absent fields are NULL; fields after the
    third are ignored; no trimming or case change.  ``epoch_s`` is BIGINT only
    for an optional minus sign and digits (``NaN``, ``17e8``, ``1.5`` give NULL).
    """
    body = F.regexp_replace(F.col("line"), "\t+$", "")
    fields = F.when(body != "", F.split(body, "\t", -1))
    return evaluate_once(lines, _f=fields).select(
        "event_file", "line_no",
        F.get(F.col("_f"), 0).alias("user_id"),
        strict_bigint(F.get(F.col("_f"), 1)).alias("epoch_s"),
        F.get(F.col("_f"), 2).alias("url"),
    )


def domain_events(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events that count toward the daily domain rollup, with ``day`` and ``domain``.

    Keeps rows with a time whose day in ``tz`` lies in years 1 to 9999 and a
    well-formed absolute URL with an ASCII host; ``domain`` is the host less
    one leading lower-case ``www.``.
    """
    return (
        evaluate_once(events, day=epoch_day("epoch_s", tz), domain=site_domain("url"))
        .filter(F.col("day").isNotNull() & F.col("domain").isNotNull())
    )


def arrival_day(event_file_col: str = "event_file"):
    """The ``yyyyMMdd`` arrival folder day of an event file, as DATE."""
    from logweave.functions.time import parse_iso_day

    digits = F.regexp_extract(F.col(event_file_col), r"(?:^|/)([0-9]{8})/", 1)
    return parse_iso_day(F.concat_ws("-", F.substring(digits, 1, 4),
                                     F.substring(digits, 5, 2), F.substring(digits, 7, 2)))


def arrival_folder(event_file_col: str = "event_file"):
    """The folder part of an event file name (``user_events/YYYYMMDD``)."""
    return F.regexp_extract(F.col(event_file_col), r"^(.*)/[^/]*$", 1)
