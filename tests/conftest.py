"""Shared fixtures: one local Spark session and DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tessera.session import local_session

TABLES = [
    "customer", "orders", "card_holders", "card_usage", "taxi_trips", "power_readings",
    "wind_days", "property_trades", "wine_samples", "registry_log", "run_metrics",
]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = local_session(cores=8, shuffle_partitions=8, app="tessera-tests", extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


def duck_query(sql: str, root: str):
    """Run ``sql`` in DuckDB with each table registered as a view over its Parquet file."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns=None, digits=6):
    """Rows of a Spark frame as sorted tuples, doubles rounded."""
    cols = columns or df.columns
    out = [tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, root: str, digits: int = 6):
    """The Spark frame and the DuckDB query hold the same rows (order-insensitive)."""
    expected, names = duck_query(sql, root)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of(spark_df, digits=digits)
    want = sorted([tuple(_norm(v, digits) for v in r) for r in expected], key=repr)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:5]
