"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

# Input tables the reference queries may read.
TABLES = [
    "staff", "timesheets", "payroll_records", "roster_2025_01_31", "roster_2025_02_14",
    "roster_2025_03_31", "hire_rates", "band_hiring_costs", "hiring_plans", "report_requests",
]

SPARK_TO_DUCKDB = {
    "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR",
    "date": "DATE", "boolean": "BOOLEAN", "array<string>": "VARCHAR[]",
    "decimal(18,2)": "DECIMAL(18,2)", "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) or not math.isnan(x)
                  else float("inf")) if not isinstance(x, tuple) else (False, "t", str(x))
                 for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _round_for_sort(row):
    return tuple(round(x, 4) if isinstance(x, float) and math.isfinite(x) else x for x in row)


def assert_matches(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Same column names and types, same rows (order-insensitive, doubles to 1e-9)."""
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = [tuple(_norm(v) for v in r) for r in ref.fetchall()]
    ref_types = [str(t) for t in con.execute(f"DESCRIBE ({sql})").fetchall() and
                 [r[1] for r in con.execute(f"DESCRIBE ({sql})").fetchall()]]
    got_cols = df.columns
    assert got_cols == ref_cols, f"columns differ: {got_cols} vs {ref_cols}"
    got_types = [SPARK_TO_DUCKDB.get(t, t) for _, t in df.dtypes]
    assert got_types == ref_types, f"types differ: {got_types} vs {ref_types}"
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got_rows) == len(ref_rows), f"row count {len(got_rows)} vs {len(ref_rows)}"
    got_sorted = sorted(got_rows, key=lambda r: _sort_key(_round_for_sort(r)))
    ref_sorted = sorted(ref_rows, key=lambda r: _sort_key(_round_for_sort(r)))
    for g, r in zip(got_sorted, ref_sorted):
        assert all(_close(a, b) for a, b in zip(g, r)), f"row differs:\n spark {g}\n duckdb {r}"
