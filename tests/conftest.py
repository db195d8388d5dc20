"""Shared fixtures: one local Spark session, the test tables, a DuckDB view set."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("voyage-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(_data_root() / "odd")


def duckdb_views(root: str):
    import duckdb

    con = duckdb.connect()
    for f in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def normalize(value):
    """A hashable, order-insensitive-friendly form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
