"""Access-log ingest: combined-format text lines into typed rows.

Three readings of the same lines are offered:

* :func:`parse_access_log` - the typed log table with a validity flag;
* :func:`regex_table` - the five-string log table of a whole-line pattern;
* :func:`positional_fields` - nine space-separated positional fields.

Copies of a physical line (same ``log_file`` and ``line_no``) are identical
in every column, so one row per key is kept with a hash ``distinct()`` over
the key and whatever columns a job uses.  Jobs parse where the lines are read
and de-duplicate afterwards: the de-duplicating shuffle carries only the
parsed columns the job needs, uses hash aggregation (``dropDuplicates`` keeps
string columns with ``first()``, which forces a sort), and is keyed on the
uniformly spread (``log_file``, ``line_no``) pair rather than on a skewed
client address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import evaluate_once, regex_fields, strict_bigint
from logweave.functions.time import parse_iso_day, wallclock

LINE_KEY = ["log_file", "line_no"]

# Combined log format, one whole-line pattern (Java regex).  Groups:
#  1 host  2 identity  3 user  4 dd  5 Mon  6 yyyy  7 HH  8 mm  9 ss  10 offset
# 11 method  12 path (absent for a two-word request)  13 protocol
# 14 status  15 bytes or '-'  16 referer  17 agent (to the last quote).
COMBINED_LOG_PATTERN = (
    r'(?s)^([^ ]+) ([^ ]+) ([^ ]+) '
    r'\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([^ \]]+)\] '
    r'"([^" ]+) (?:([^" ]+) )?([^" ]+)" '
    r'([0-9]+) ([0-9]+|-) '
    r'"([^"]*)" "(.*)"[^"]*$'
)
COMBINED_LOG_GROUPS = 17

ACCESS_LOG_COLUMNS = [
    "log_file", "line_no", "ip", "identity", "user", "ts", "utc_offset", "method",
    "path", "status", "bytes", "referer", "user_agent", "is_valid", "line",
]

# The five-string log table: host, date, request path, response code, size.
LOG_TABLE_PATTERN = r'^(\S*) \S* \S* \[(\S*) .*] "\S* (/\S*) .*?" (\d*) (\d*) .*$'
LOG_TABLE_COLUMNS = ["host", "date", "request", "response_code", "response_size"]

# Nine positional fields of a space-split line.
POSITIONAL_COLUMNS = ["ip", "miss_1", "miss_2", "req_time", "req_string",
                      "ans_code", "ans_size", "ref", "bro_id"]


def _combined_log_fields(lines: DataFrame) -> DataFrame:
    """Add ``_f``: the 17 groups of :data:`COMBINED_LOG_PATTERN`, or NULL when it does not match.

    One regex pass rewrites each line into its groups (see
    :func:`~logweave.functions.text.regex_fields`), evaluated once per line.
    """
    return evaluate_once(lines, _f=regex_fields("line", COMBINED_LOG_PATTERN, COMBINED_LOG_GROUPS))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed access-log rows, one per input row; invalid lines keep only ``line``.

    A line is valid when it is host, identity, user, ``[time offset]``, a quoted
    request of two or three words, digits for status, digits or ``-`` for
    bytes, a quoted referer and a quoted agent running to the last quote, and
    the time is a real calendar time.  ``ts`` is the wall clock as written.
    """
    f = F.col("_f")

    def g(i: int):
        return F.element_at(f, i)

    parsed = _combined_log_fields(lines)
    parsed = parsed.withColumns({
        "_ts": wallclock(g(4), g(5), g(6), g(7), g(8), g(9)),
        "_status": g(14).try_cast("int"),
        "_bytes": F.when(g(15) != "-", g(15).try_cast("bigint")),
    })
    valid = (
        f.isNotNull() & F.col("_ts").isNotNull() & F.col("_status").isNotNull()
        & ((g(15) == "-") | F.col("_bytes").isNotNull())
    )
    parsed = parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
    v = F.col("is_valid")
    return parsed.select(
        "log_file", "line_no",
        F.when(v, g(1)).alias("ip"),
        F.when(v, g(2)).alias("identity"),
        F.when(v, g(3)).alias("user"),
        F.when(v, F.col("_ts")).alias("ts"),
        F.when(v, g(10)).alias("utc_offset"),
        F.when(v, g(11)).alias("method"),
        F.when(v & (g(12) != ""), g(12)).alias("path"),
        F.when(v, F.col("_status")).alias("status"),
        F.when(v, F.col("_bytes")).alias("bytes"),
        F.when(v, g(16)).alias("referer"),
        F.when(v, g(17)).alias("user_agent"),
        "is_valid",
        "line",
    )


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per physical line (``log_file``, ``line_no``); copies are identical."""
    return df.distinct()


def distinct_hits(log: DataFrame, *cols: str) -> DataFrame:
    """Valid typed rows, one per physical line, projected to ``cols``.

    ``log`` may hold repeated deliveries of a line; they collapse here.
    """
    extra = [c for c in cols if c not in LINE_KEY]
    return log.filter(F.col("is_valid")).select(*LINE_KEY, *extra).distinct().select(*cols)


def access_log(lines: DataFrame) -> DataFrame:
    """The typed log table: parsed, one row per physical line."""
    return parse_access_log(distinct_lines(lines))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Typed rows parsed where the lines are read; repeated deliveries are kept.

    Jobs over these rows de-duplicate with :func:`distinct_hits` on the
    columns they use.
    """
    return parse_access_log(lines)


def file_day(log_file_col="log_file"):
    """The ``yyyy-MM-dd`` day at the end of a log file name, as DATE (NULL if none)."""
    return parse_iso_day(F.regexp_extract(F.col(log_file_col), r"([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1))


def regex_table(lines: DataFrame, pattern: str = LOG_TABLE_PATTERN,
                columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One string column per capture group of a whole-line pattern.

    A line that does not match gives a row with every column NULL.
    """
    columns = columns or LOG_TABLE_COLUMNS
    keep = LINE_KEY if keep is None else keep
    fields = regex_fields("line", pattern, len(columns))
    return evaluate_once(lines, _f=fields).select(
        *keep, *[F.element_at(F.col("_f"), i + 1).alias(name) for i, name in enumerate(columns)]
    )


def positional_fields(lines: DataFrame, columns: list[str] | None = None, sep: str = " ",
                      integer_fields: tuple[str, ...] = ("ans_size",),
                      keep: list[str] | None = None) -> DataFrame:
    """Split each line on every single ``sep``; named fields, missing ones NULL.

    Fields after the last named column are dropped; ``integer_fields`` become
    BIGINT when they are an optional minus sign and digits, else NULL.
    """
    import re

    columns = columns or POSITIONAL_COLUMNS
    keep = LINE_KEY if keep is None else keep
    parts = F.split(F.col("line"), re.escape(sep), -1)
    out = []
    for i, name in enumerate(columns):
        c = F.get(parts, i)
        out.append((strict_bigint(c) if name in integer_fields else c).alias(name))
    return lines.select(*keep, *out)
