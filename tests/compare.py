"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("checkpoints", "transactions", "chain_events", "tokens", "pools", "base_tokens",
          "quote_responses", "price_feeds", "block_status", "vaults", "coin_objects", "clmm_positions",
          "protocol_markets", "protocol_positions", "receipt_coins", "lending_ledger")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int = 10):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="milliseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, columns):
    rows = []
    for r in df.select(*columns).collect():
        d = r.asDict(recursive=False)
        rows.append(tuple(norm(d[c]) for c in columns))
    return rows


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(norm(d[c]) for c in columns))
    return out


def diff(df, con, sql, columns=None, limit: int = 5):
    """Empty list when equal; else a few rows only on one side."""
    columns = columns or df.columns
    a = Counter(spark_rows(df, columns))
    b = Counter(duck_rows(con, sql, columns))
    if a == b:
        return []
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return [("spark", sum(a.values()), only_a), ("sql", sum(b.values()), only_b)]
