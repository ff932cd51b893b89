"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("ontime", "ontime_lines", "airports", "carriers")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablestats-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("tablestats-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, f"{v:.{digits}g}")
    if isinstance(v, int):
        return (1, f"{float(v):.{digits}g}") if abs(v) > 2**53 else (1, str(v))
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None) - (v.utcoffset() or v - v)
        return (1, v.isoformat())
    return (1, str(v))


def normalize(rows, digits: int = 9):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(df, con, sql, digits: int = 9):
    got = normalize(spark_rows(df), digits)
    want = normalize(duck_rows(con, sql), digits)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
