"""Every report against its plain-SQL statement, run by DuckDB on the same files."""

from __future__ import annotations

import os
import re

import duckdb
import pyarrow as pa
import pytest

from adcredit.plans import  reports
from tests.compare import diff


def in_order(rows: pa.Table, sql: str) -> bool:
    """Whether `rows` come in the order that ends the statement, rows of equal keys in any."""
    order = re.search(r"ORDER BY ([^()]*?)(LIMIT \d+)?$", sql.strip())
    if not order:
        return True
    keys = re.sub(r"\b[a-z]\.", "", order[1])
    places = list(range(rows.num_rows))
    numbered = rows.append_column("_place", pa.array(places, pa.int64()))
    con = duckdb.connect()
    con.register("numbered", numbered)
    return [r[-1] for r in con.execute(f"SELECT * FROM numbered ORDER BY {keys}, _place").fetchall()] == places


def test_wrong_order_is_noticed():
    rows = pa.table({"day": [1, 2, 2], "n": [5, 6, 7]})
    assert in_order(rows, "SELECT * FROM t ORDER BY d.day") and in_order(rows, "SELECT 1")
    assert not in_order(rows, "SELECT * FROM t ORDER BY day, n DESC LIMIT 3")
