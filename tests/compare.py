"""Comparison of Spark results with DuckDB expected-result SQL over the same table folder."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from fleetlens.sources.schemas import FLEET_TABLES


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FLEET_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [tuple(r) for r in cur.fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return ("f", str(value))
        return ("f", round(value, 4))
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    return ("o", str(value) if value is not None else None)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b) or math.isnan(a) or math.isnan(b):
            return str(a) == str(float(b))
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows: list[tuple], expected_rows: list[tuple], context: str = "") -> None:
    """Equal as multisets; doubles equal within a relative 1e-9."""
    assert len(spark_rows) == len(expected_rows), f"{context}: {len(spark_rows)} rows against {len(expected_rows)}"
    left = sorted(spark_rows, key=lambda r: repr(tuple(_norm(v) for v in r)))
    right = sorted(expected_rows, key=lambda r: repr(tuple(_norm(v) for v in r)))
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{context}: {a} != {b}"
