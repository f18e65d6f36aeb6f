"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and the small ``odd`` folder of nulls and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from plantline.schemas import BRONZE_TABLES
from plantline.session import SESSION_SETTINGS


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("plantline-tests")
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="plantline-test-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in [*BRONZE_TABLES, "ingestion_log", "sheet_rows"]:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, (dt.datetime, dt.date, str, bool, int)):
        return value
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(canon(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, con, sql: str):
    cols = spark_df.columns
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want
