"""Shared fixtures: one local Spark session, DuckDB views over the raw tables."""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

RAW_TABLES = ["event_logs", "user_sessions", "search_queries", "support_tickets",
              "moderation_queue", "product_price_history", "user_recommendations"]


def data_dir(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="docmarts-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("docmarts-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("0.01")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
