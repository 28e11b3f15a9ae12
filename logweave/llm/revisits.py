"""Resolution of "not modified" captures in web archives.

A crawler that gets the answer 304 stores a revisit record without a body.  Its content is that of
the latest earlier full response for the same canonical URL, provided the validators agree; the
revisit's headers update the stored ones except those that describe the body or the connection.

The as-of join works in time buckets: each bucket of a URL keeps its last full response, these few
rows are carried forward, and only within a bucket are records put in order.  A URL with very many
captures is thus spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600
#: Headers of a revisit that never replace the stored response's.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
                "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Host in lower case without user or default port, then path and query; scheme and fragment are dropped."""
    whole = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(whole, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", 1))
    rest = F.regexp_replace(whole, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", "")
    return F.concat(F.regexp_replace(host, r":(80|443)?$", ""), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name; null if there is none."""
    return F.get(F.transform(F.filter(headers, lambda h: F.lower(h["name"]) == name), lambda h: F.trim(h["value"])), 0)


def merged_headers(stored: Column, revisit: Column) -> Column:
    """The stored headers, with those that the revisit may update replaced by its own."""
    listed = F.split(F.lower(F.coalesce(header(revisit, "connection"), F.lit(""))), r"\s*,\s*")
    barred = F.array_union(F.array(*[F.lit(h) for h in KEPT_HEADERS]), listed)
    new = F.filter(revisit, lambda h: ~F.array_contains(barred, F.lower(h["name"])))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)


def _checked(stored: Column, revisit: Column) -> Column:
    """How the revisit's validators compare: ``etag``, ``last-modified``, ``none`` given, or ``mismatch``."""
    tag = F.regexp_replace(header(revisit, "etag"), "^W/", "")
    date = header(revisit, "last-modified")
    same_tag = tag == F.regexp_replace(header(stored, "etag"), "^W/", "")
    return (F.when(tag.isNotNull(), F.when(same_tag, "etag").otherwise("mismatch"))
            .when(date.isNotNull(), F.when(date == header(stored, "last-modified"), "last-modified").otherwise("mismatch"))
            .otherwise("none"))


def resolve_revisits(records: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row for each revisit: ``record_id, url, captured, source_id, matched, headers, body``.

    ``records`` has ``record_id, kind`` (``response`` or ``revisit``), ``url, captured`` (timestamp),
    ``headers`` (array of name and value) and ``body``.  Earlier means an earlier capture, or the
    same time and a smaller record id.  ``matched`` is ``etag``, ``last-modified`` or ``none`` (the
    revisit names no validator, and is taken at its word); for ``mismatch`` and ``missing`` (no
    earlier response; also if URL or time is null) the revisit keeps its own headers and has no
    body.  Repeated records are counted once.
    """
    rows = (records.where(F.col("kind").isin("response", "revisit"))
            .select("record_id", "kind", "url", "captured", F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>")).alias("headers"),
                    canonical_url(F.col("url")).alias("site"), F.floor(F.unix_timestamp("captured") / bucket_seconds).alias("bucket"))
            .dropDuplicates(["record_id", "kind"]))
    full = F.when((F.col("kind") == "response") & F.col("site").isNotNull() & F.col("captured").isNotNull(), F.struct("captured", "record_id", "headers"))
    by_time = Window.partitionBy("site").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("site", "bucket").agg(F.max(full).alias("last"))
               .select("site", "bucket", F.last("last", ignorenulls=True).over(by_time).alias("carried")))
    inside = Window.partitionBy("site", "bucket").orderBy("captured", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("near", F.last(full, ignorenulls=True).over(inside)).where("kind = 'revisit'")
             .join(carried, ["site", "bucket"], "left").withColumn("stored", F.coalesce("near", "carried")))
    matched = F.when(F.col("stored").isNull(), "missing").otherwise(_checked(F.col("stored.headers"), F.col("headers")))
    found = found.withColumn("matched", matched).withColumn("good", ~F.col("matched").isin("missing", "mismatch"))
    found = found.select("record_id", "url", "captured", F.when(F.col("good"), F.col("stored.record_id")).alias("source_id"), "matched",
                         F.when(F.col("good"), merged_headers(F.col("stored.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
    bodies = records.where("kind = 'response'").select(F.col("record_id").alias("source_id"), "body").dropDuplicates(["source_id"])
    # Only resolved revisits are joined: the others have no source and would all meet in one task.
    resolved = found.where("source_id IS NOT NULL").join(bodies, "source_id", "left")
    alone = found.where("source_id IS NULL").withColumn("body", F.lit(None).cast(bodies.schema["body"].dataType))
    columns = ["record_id", "url", "captured", "source_id", "matched", "headers", "body"]
    return resolved.select(columns).unionByName(alone.select(columns))
