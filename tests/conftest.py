"""Shared fixtures: one local Spark session, table folders and DuckDB views."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest

from salesmart.session import build_session

RAW_TABLES = ["order_headers", "order_items", "order_payments", "order_reviews", "customers",
              "sellers", "products", "category_translation", "geolocation_raw"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesmart-tests-")
    session = build_session(
        app_name="salesmart-tests", master="local[*]", shuffle_partitions=8,
        extra_conf={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def row_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=row_key)
