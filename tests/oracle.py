"""Compare a Spark result with a DuckDB statement over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEEDS = ["retailers", "visits", "sell_out", "weather", "ndvi", "pest_reports", "crop_catalog",
         "reps", "rep_assignments", "plan_history"]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(v):
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and isinstance(v, float):
        return v
    if v is not None and type(v).__name__ == "Decimal":
        return float(v)
    return v


def close(a, b, tol=1e-9) -> bool:
    """Equal values; floats within ``tol`` (0 means bit-identical)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b if tol == 0 else math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_same(df, source_dir: str, sql: str, keys: list[str] | None = None, tol: float = 0.0) -> int:
    """Assert equal column names and equal multisets of rows (floats equal, or within ``tol``)."""
    cols, expected = duck_rows(source_dir, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = [tuple(normalise(x) for x in r) for r in df.collect()]
    expected = [tuple(normalise(x) for x in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    got.sort(key=lambda r: _key(r, idx))
    expected.sort(key=lambda r: _key(r, idx))
    bad = [(g, e) for g, e in zip(got, expected) if not close(g, e, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
