"""Friend-graph ingest: ``owner<TAB>{(id,mask),(id,mask),...}`` adjacency lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import evaluate_once, regex_fields

_INT = r"-?[0-9]+"
# Owner id, one tab, a braced bag, and nothing else.
LINE_PATTERN = r"^([0-9]+)\t\{(.*)\}\z"
# One (id,mask) tuple of decimal integers.
TUPLE_PATTERN = r"\((" + _INT + r"),(" + _INT + r")\)"


def _bag_is_well_formed(body, n_tuples):
    """True when ``body`` is zero or more tuples separated by commas with optional spaces.

    Checked without a repeated regex group: Java's regex engine recurses once
    per repetition of a group, which overflows the stack on hub lines holding
    thousands of tuples.  Each tuple becomes ``T``, each separator ``,``, and
    the result must equal ``T,T,...,T`` for the number of tuples found.
    """
    marked = F.regexp_replace(F.regexp_replace(body, TUPLE_PATTERN, "T"), " *, *", ",")
    expected = F.when(n_tuples == 0, F.lit("")).otherwise(
        F.concat(F.repeat(F.lit("T,"), n_tuples - 1), F.lit("T")))
    return marked == expected


FRIEND_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mask", T.LongType()),
]))


def parse_adjacency(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every input row with ``user_id``, ``friends`` and ``is_valid``.

    ``friends`` keeps the tuples in written order, repeats and self-entries
    included; ``{}`` gives an empty list.  Lines that do not parse, or whose
    numbers overflow 64 bits, have ``is_valid`` false and NULL fields.
    """
    keep = ["graph_file", "line_no"] if keep is None else keep
    split = evaluate_once(lines, _m=regex_fields("line", LINE_PATTERN, 2))
    body = F.element_at(F.col("_m"), 2)
    split = evaluate_once(split, _tuples=F.regexp_extract_all(body, F.lit(TUPLE_PATTERN), 0))
    tuples = F.col("_tuples")

    def to_struct(t):
        pair = F.split(F.substring(t, F.lit(2), F.length(t) - 2), ",", 2)
        return F.struct(F.get(pair, 0).try_cast("bigint").alias("id"),
                        F.get(pair, 1).try_cast("bigint").alias("mask"))

    ok_line = F.col("_m").isNotNull() & _bag_is_well_formed(body, F.size(tuples))
    out = evaluate_once(
        split,
        _owner=F.when(ok_line, F.element_at(F.col("_m"), 1).try_cast("bigint")),
        _friends=F.when(ok_line, F.transform(tuples, to_struct)),
    )
    ok = (
        F.col("_owner").isNotNull() & F.col("_friends").isNotNull()
        & F.forall(F.col("_friends"), lambda t: t["id"].isNotNull() & t["mask"].isNotNull())
    )
    out = out.withColumn("is_valid", F.coalesce(ok, F.lit(False)))
    v = F.col("is_valid")
    return out.select(
        *keep,
        F.when(v, F.col("_owner")).alias("user_id"),
        F.when(v, F.col("_friends")).cast(FRIEND_TYPE).alias("friends"),
        "is_valid", "line",
    )


def friend_lists(lines: DataFrame) -> DataFrame:
    """Parsed lists only: ``graph_file, line_no, user_id, friends``."""
    return (parse_adjacency(lines).filter("is_valid")
            .select("graph_file", "line_no", "user_id", "friends"))


def friend_edges(lists: DataFrame) -> DataFrame:
    """Distinct (``owner``, ``friend``) pairs: each owner's merged friend set.

    Lines of one owner are merged; repeats collapse; the owner's own id is kept
    (callers drop it where a job excludes it).  Exploding first and
    de-duplicating by (owner, friend) keeps a hub's list spread over many
    tasks instead of gathering it in one row.
    """
    return (lists.select(F.col("user_id").alias("owner"), F.explode("friends.id").alias("friend"))
            .dropDuplicates(["owner", "friend"]))
