"""Shared test helpers: test-data location, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "charging_stations", "fleet_models", "sales_monitor", "grid_snapshots", "state_aliases",
)


def data_dir(name: str) -> str:
    """A folder of the test data (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def compare(spark_rows, duck_rows, digits: int = 6) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    a, b = normalised(spark_rows, digits), normalised(duck_rows, digits)
    if a == b:
        return []
    diffs = [f"rows: spark {len(a)} duckdb {len(b)}"]
    sa, sb = set(a), set(b)
    diffs += [f"only spark: {r}" for r in list(sa - sb)[:5]]
    diffs += [f"only duckdb: {r}" for r in list(sb - sa)[:5]]
    return diffs
