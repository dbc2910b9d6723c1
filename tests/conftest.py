"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

import collections
import math
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("playmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def fresh_warehouse(spark):
    """Point the jobs at an empty warehouse for one test."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.playmart.warehouse", f"{root}/warehouse")
    yield root
    spark.conf.unset("spark.playmart.warehouse")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    cols = df.columns
    return collections.Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ("client_log", "songs_raw", "users_wechat", "users_alipay", "users_qq", "users_app", "logins", "songs_text"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    res = con.sql(sql)
    return res.columns, collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
