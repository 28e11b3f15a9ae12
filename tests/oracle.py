"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from importlib import resources

import duckdb

TABLES = ["access_lines", "event_lines", "friend_lines", "cell_puts", "lookup_keys", "range_requests"]


def oracle_sql(name: str) -> str | None:
    path = resources.files("logweave.plans") / "sql" / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items())) if not _is_struct(v) else \
            tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _is_struct(d: dict) -> bool:
    return all(isinstance(k, str) for k in d) and list(d) in (["id", "mask"],)


def normalized(rows) -> list:
    return sorted((norm(tuple(r)) for r in rows), key=repr)


def compare(spark_rows, sql_rows) -> tuple[bool, str]:
    a, b = normalized(spark_rows), normalized(sql_rows)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a, only_b = list(sa - sb)[:3], list(sb - sa)[:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
