"""Compare a Spark result with DuckDB over the same Parquet tables.

Rows are compared as Python values so that null and NaN stay different.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("play_log", "play_log_lines", "text_lines", "timed_plays")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0null", "")
    if isinstance(v, bool):
        return ("2num", float(v))
    if isinstance(v, float):
        return ("1nan", "") if math.isnan(v) else ("2num", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("2num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("3ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("5seq", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("5seq", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("5seq", tuple(_norm(x) for x in v.values()))
    return ("4str", str(v))


def _close(a, b, rel) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "5seq":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def _sorted(rows):
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert that a Spark DataFrame and a DuckDB query give the same multiset
    of rows (floats within ``rel``); returns the row count."""
    got = spark_df.collect()
    cols, want = duckdb_rows(tables_dir, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    g, w = _sorted(got), _sorted(want)
    assert len(g) == len(w), (len(g), len(w))
    for i, (x, y) in enumerate(zip(g, w)):
        assert all(_close(a, b, rel) for a, b in zip(x, y)), (i, x, y)
    return len(g)
