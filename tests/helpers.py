"""Helpers shared by the tests: canonical row form and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "film_work", "person", "genre", "person_film_work", "genre_film_work",
    "content_changes", "search_requests",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def canon(v):
    """A JSON-ready canonical form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: canon(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {str(k): canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [canon(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    return v


def spark_rows(df) -> list[str]:
    cols = df.columns
    return sorted(json.dumps([canon(r[c]) for c in cols], ensure_ascii=False) for r in df.collect())


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> list[str]:
    rel = con.sql(sql)
    return sorted(json.dumps([canon(x) for x in row], ensure_ascii=False) for row in rel.fetchall())


def diff(a: list[str], b: list[str], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb)[:limit]
    only_b = sorted(sb - sa)[:limit]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"
