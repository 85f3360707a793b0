"""Shared fixtures: one local Spark session with its own warehouse and checkpoint
folders, the test-data folder from ``TEST_DATA_DIR``, and a DuckDB reference
connection over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = ("vendas", "clientes", "produtos", "preco_competidores")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="retailstar-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("retailstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def duck_connect(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalise(value):
    """Comparable form of a cell: doubles to 9 significant digits, aware times naive."""
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(normalise(v) for v in r) for r in df.select(*columns).collect()), key=repr)


def duck_rows(con, sql, columns):
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(normalise(r[i]) for i in idx) for r in result.fetchall()), key=repr)
