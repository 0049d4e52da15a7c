"""Compare a Spark result with a DuckDB statement of it over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_NAMES = ["category", "division", "shipper", "product", "customers",
             "order_headers", "order_lines", "shipping"]


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("x", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if "x" in (a[0], b[0]) and {a[0], b[0]} <= {"x", "n"}:
        if a[0] == b[0]:
            return a[1] == b[1]  # money is exact
        a, b = ("n", float(a[1])), ("n", float(b[1]))
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> int:
    """Rows of ``df`` equal the DuckDB rows of ``sql`` (as a multiset unless ``ordered``)."""
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = duck(sql, folder)
    want_rows = [tuple(_norm(v) for v in r) for r in want]
    assert list(df.columns) == cols, (df.columns, cols)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        want_rows = sorted(want_rows, key=_key)
    for i, (g, w) in enumerate(zip(got_rows, want_rows)):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), (i, g, w)
    return len(got_rows)
