"""Shared fixtures: one local Spark session, dataset folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shelfwise.session import build_session

TABLES = [
    "locations", "suppliers", "products", "inventory_current", "inventory_updates",
    "sales_transactions", "purchase_orders", "transfer_lanes", "approval_history",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-tests-")
    session = build_session(
        "local[4]",
        app_name="shelfwise-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store_dir(spark, tmp_path):
    """A fresh store folder per test, so stored outputs never leak between tests."""
    spark.conf.set("shelfwise.store.dir", str(tmp_path / "store"))
    yield str(tmp_path / "store")
    spark.conf.unset("shelfwise.store.dir")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
