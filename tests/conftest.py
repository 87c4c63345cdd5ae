"""Shared fixtures: one local Spark session, the test-data folders and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerlink.session import build_session

TABLES = ["card_events", "accounts", "service_replies", "account_file_lines", "job_log_lines",
          "service_requests"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="ledgerlink-tests-")
    session = build_session("local[4]", "ledgerlink-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB (UTC micros for timestamps,
    9 significant digits for floats)."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", round((v - dt.datetime(1970, 1, 1)).total_seconds() * 1e6))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    rel = duck(data_dir).execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = bag(rel.fetchall())
    got = bag(df.collect())
    assert df.columns == expected_cols
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
