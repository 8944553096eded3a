"""Shared fixtures: one local Spark session and DuckDB comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("listing_rows", "detail_rows", "raw_pages", "taxonomy", "prior_active")


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="advertlake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("advertlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", folder)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v, exact: bool = False):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v if exact else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, exact) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), exact)
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    """Rows in a stable order: by their values with floats rounded, so tiny float noise cannot reorder them."""
    return sorted(rows, key=lambda r: repr(_norm(r)))


def rows_of_spark(df, exact: bool = False) -> list[tuple]:
    return _sorted([tuple(_norm(x, exact) for x in r) for r in df.collect()])


def _connect(tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_columns(tables_dir: str, sql: str) -> list[str]:
    return list(_connect(tables_dir).sql(sql).columns)


def rows_of_sql(tables_dir: str, sql: str, columns: list[str], exact: bool = False) -> list[tuple]:
    rel = _connect(tables_dir).sql(sql)
    got = rel.select(*[f'"{c}"' for c in columns]).fetchall()
    return _sorted([tuple(_norm(x, exact) for x in r) for r in got])


def _same(x, y) -> bool:
    """Equal values; floats within a relative 1e-9, since sums in another order differ in the last bits."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols = df.columns
    a = rows_of_spark(df, exact=True)
    b = rows_of_sql(tables_dir, sql, cols, exact=True)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
