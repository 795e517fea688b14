"""Shared fixtures: one local Spark session, table folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import uuid

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "change_log", "change_messages", "change_envelopes", "source_loans", "loan_api_pages", "monitor_polls",
    "metric_samples", "alert_rules",
]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's checkpoint folder when one is configured; each test session writes below it
    # in a folder of its own.  Only without one does the session get a scratch folder.
    base = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="run-")
        session.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    session.conf.set("ledgerflow.storageRoot", f"{base.rstrip('/')}/tests-{uuid.uuid4().hex[:12]}")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1e6))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return v
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, key_len: int | None = None) -> None:
    """Compare two row collections as multisets, doubles within a tiny tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if key_len:
        a = sorted(a, key=lambda r: repr(r[:key_len]))
        e = sorted(e, key=lambda r: repr(r[:key_len]))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_)), f"{ra} != {re_}"
