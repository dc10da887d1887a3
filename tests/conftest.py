"""Shared fixtures: one local Spark session, the stored tables, a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("readings", "meter_messages", "feature_windows", "scored_windows")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wattline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="wattline-test-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _norm(v):
    import datetime as _dt

    if v is None:
        return None
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    try:
        if v is pd.NaT or v is pd.NA:
            return None
    except TypeError:
        pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)) and getattr(v, "ndim", 0) == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        else:
            key.append((2, str(v)))
    return key


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y)
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {u} != {w}\n{x}\n{y}"
            elif isinstance(u, bool) or isinstance(w, bool):
                assert u == w, f"row {i} col {j}: {u} != {w}"
            elif isinstance(u, (int, float)) and isinstance(w, (int, float)):
                assert math.isclose(float(u), float(w), rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {u} != {w}"
            else:
                assert u == w, f"row {i} col {j}: {u!r} != {w!r}\n{x}\n{y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck_for(tables_dir).execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_matches_sql(df, sql: str, tables_dir: str, nonempty: bool = True):
    """The Spark frame equals the DuckDB query over the same tables, as a multiset."""
    names, expected = sql_rows(sql, tables_dir)
    assert df.columns == names
    if nonempty:
        assert len(expected) > 0, "the reference query returned no rows"
    assert_same_rows(spark_rows(df), expected)
