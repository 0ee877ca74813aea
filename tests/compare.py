"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("bronze_txn", "landing_csv", "scored_txn", "silver_runs", "resent_csv")


def duck_rows(sql: str, root: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, ndigits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, ndigits)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v.quantize(Decimal("0.01")))
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, ndigits) for x in v)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str, ndigits: int = 9):
    names, expected = duck_rows(sql, root)
    assert list(df.columns) == names, (df.columns, names)
    got = Counter(tuple(_norm(v, ndigits) for v in r) for r in rows_of(df))
    want = Counter(tuple(_norm(v, ndigits) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
