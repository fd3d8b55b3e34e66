"""Shared fixtures: one local session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from strata.session import build_session
from strata.sources.feeds import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    workspace = tempfile.mkdtemp(prefix="strata-tests-")
    session = build_session(
        master="local[4]", app_name="strata-tests", shuffle_partitions=8,
        extra={"strata.workspace": workspace, "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canon(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, folder: str):
    """Compare a Spark result with DuckDB's answer as multisets of rows."""
    expected = duck(folder).execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g, e = canon(got), canon(expected)
    for a, b in zip(g, e):
        assert a == b, f"first difference: {a} != {b}"
