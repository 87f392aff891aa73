"""Helpers that run a report's SQL statement in DuckDB and compare it with Spark's rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["sessions", "leads", "lead_updates", "ya_ads", "vk_ads"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def diff(spark_rows, duck_rows_, ordered: bool = False, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows_)
    if ordered:
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {i}: spark {x} != sql {y}"
        if len(a) != len(b):
            return f"row counts differ: spark {len(a)}, sql {len(b)}"
        return ""
    ca, cb = Counter(a), Counter(b)
    only_a, only_b = ca - cb, cb - ca
    if not only_a and not only_b:
        return ""
    return (
        f"spark {len(a)} rows, sql {len(b)} rows; only in spark: {list(only_a.elements())[:limit]}; "
        f"only in sql: {list(only_b.elements())[:limit]}"
    )
