"""Shared fixtures: one local Spark session, the test-data folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "envelopes", "send_log", "control_log", "runs", "targets", "samples",
    "scrapes", "beans", "progress", "lake_files", "probes", "log_lines",
]


def data_dir(scale: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="telemetry-lake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("telemetry-lake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def duck_rows(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def assert_same(spark_df, con, sql: str, columns=None):
    """The Spark result equals the SQL result as a multiset of rows (floats to 6 decimals)."""
    columns = columns or spark_df.columns
    got, want = rows_of(spark_df, columns), duck_rows(con, sql, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
