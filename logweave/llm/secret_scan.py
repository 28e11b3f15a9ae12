"""Secrets in texts, with parts of one credential linked to each other.

Some patterns are telling on their own: an assignment to a secret's name, an access key id, a long
run of hexadecimal digits.  Others are weak: a login name, an unlabelled key, an endpoint.  A weak
identifier or secret counts only if a complementary part, strong or weak, lies within the same
scope, a set distance in the text; an endpoint counts near a part that counts.  The value of a
login name is no second part beside that name.  Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE_CHARS = 400

#: Kind, role, pattern, group whose length counts, least length.  Strong kinds come first.
_NAMES = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = [
    ("assign", "secret", _NAMES, 2, 12),
    ("access", "identifier", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "secret", r"[0-9a-f]{16,}", 0, 16),
]
WEAK = [
    ("login", "identifier", r"""(?i)\b(user|username|login|client_id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 2, 3),
    ("key", "secret", r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}", 0, 32),
    ("endpoint", "endpoint", r"""(?i)\bhttps?://[^\s"'<>]+""", 0, 10),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]


def _pieces(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Lengths of the matches, of what lies before each, and of the group that decides."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    found = F.arrays_zip(F.transform(matches, F.length).alias("size"), between.alias("gap"), values.alias("value"))
    return F.struct(F.lit(kind).alias("kind"), F.when(F.regexp_like(text, F.lit(pattern)), found).alias("found"))


def _nearest(spans: Window, condition: Column) -> tuple[Column, Column]:
    """End of the last span before a row's own, and start of the first after it, for which ``condition`` holds."""
    before = F.max(F.when(condition, F.col("end"))).over(spans.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(F.when(condition, F.col("start")), ignorenulls=True).over(spans.rowsBetween(1, Window.unboundedFollowing))
    return before, after


def _close(spans: Window, condition: Column, scope_chars: int) -> Column:
    """Whether a span for which ``condition`` holds lies within the scope of a row's own."""
    before, after = _nearest(spans, condition)
    return F.coalesce((F.col("start") - before <= scope_chars) | (after - F.col("end") <= scope_chars), F.lit(False))


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """``k, print, kind, start, end, strong`` for every secret; positions are characters, the end exclusive.

    ``print`` is the text's hash.  Rows with equal key and text are reported once.  Matches of one
    kind never overlap; the leftmost is taken, then the next after its end.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = F.array(*[_pieces(body, kind, pattern, group) for kind, _, pattern, group, _ in STRONG + WEAK])
    rows = docs.select(F.col(key).alias("k"), F.xxhash64(body).alias("print"), F.explode(kinds).alias("m")).where("m.found IS NOT NULL")
    # The pieces between matches are one more than the matches; the last has no match.
    parts = rows.select("k", "print", "m.kind", F.posexplode("m.found").alias("n", "p")).select(
        "k", "print", "kind", "n", "p.size", "p.gap", "p.value").distinct()
    so_far = Window.partitionBy("k", "print", "kind").orderBy("n")
    least = F.create_map(*[F.lit(x) for kind, *_, n in STRONG + WEAK for x in (kind, n)])
    role = F.create_map(*[F.lit(x) for kind, r, *_ in STRONG + WEAK for x in (kind, r)])
    spans = (parts.withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far)).where("size IS NOT NULL")
             .where(F.col("value") >= least[F.col("kind")])
             .select("k", "print", "kind", (F.col("end") - F.col("size")).alias("start"), "end", role[F.col("kind")].alias("role"),
                     F.col("kind").isin([kind for kind, *_ in STRONG]).alias("strong")))
    in_text = Window.partitionBy("k", "print").orderBy("start", F.desc("strong"), "end", "kind")
    strong, identifier, secret = F.col("strong"), F.col("role") == "identifier", F.col("role") == "secret"
    before, after = _nearest(in_text, strong)
    covered = ~strong & F.coalesce((before > F.col("start")) | (after < F.col("end")), F.lit(False))
    named, _ = _nearest(in_text, identifier)
    apart = strong | ~(F.col("covered") | F.coalesce(named > F.col("start"), F.lit(False)))
    spans = spans.withColumn("covered", covered).withColumn("apart", apart)
    paired = ((identifier & _close(in_text, secret & F.col("apart"), scope_chars))
              | (secret & (_close(in_text, identifier & strong, scope_chars) | (F.col("apart") & _close(in_text, identifier, scope_chars)))))
    spans = spans.withColumn("counts", strong | (paired & ~F.col("covered")))
    reached = (F.col("role") == "endpoint") & ~F.col("covered") & _close(in_text, F.col("counts"), scope_chars)
    return spans.withColumn("linked", F.col("counts") | reached).where("linked").select("k", "print", "kind", "start", "end", "strong")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """For every row: its key, the number of strong spans of each kind, their digest, and all spans.

    Spans are listed as ``kind:start:end`` by start, then in the order of kinds.  Null and empty
    texts have none: counts of 0 and an empty list.
    """
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    found = (secret_spans(docs, key, text, scope_chars).groupBy("k", "print")
             .agg(F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "end", "kind", "strong"))).alias("spans")))
    rows = docs.select(F.col(key).alias("k"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("print"))
    none = F.array().cast("array<struct<start:bigint,place:bigint,end:bigint,kind:string,strong:boolean>>")
    rows = rows.join(found, rows["k"].eqNullSafe(found["k"]) & (rows["print"] == found["print"]), "left").select(rows["k"], F.coalesce("spans", none).alias("spans"))
    base = F.filter("spans", lambda s: s["strong"])
    counts = [_count(F.col("spans"), kind).alias(f"n_{kind}") for kind, *_ in STRONG]
    return rows.select(F.col("k").alias(key), *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
