"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from listenlake.session import configure_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    return os.path.join(TEST_DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="listenlake-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("listenlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    configure_session(session)
    yield session


@pytest.fixture(scope="session")
def small():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return tables_dir("odd")


TABLE_NAMES = ["listen_lines", "staged_listens", "artists", "releases", "tracks", "track_tags",
               "listens", "events", "part", "orders"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``tables`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, sql: str, tables: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result (as multisets, or in order)."""
    got = rows_of(df)
    con = duck(tables)
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert list(df.columns) == [d[0] for d in con.execute(sql).description]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    assert got == want
