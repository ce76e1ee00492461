"""Shared fixtures and helpers: one local Spark session, DuckDB views over the test tables.

The test tables live under ``$TEST_DATA_DIR`` (folders sf0.001, sf0.01, sf0.1
and odd). Every run gets its own scratch folder for the warehouse and the
checkpoints.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["base_plate_coordinates", "base_plate", "base_district", "base_consume_cycle_coordinates",
          "st_visitor_map", "td_home_geospatial_new", "td_work_geospatial_new", "td_geo_info_final",
          "bl_project_info", "bl_deal_info", "bl_marketable_info", "bl_supply_info"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("fenceline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame holds exactly the SQL's rows, as a multiset, columns in order."""
    got = df.collect()
    cur = con.execute(sql)
    want = cur.fetchall()
    assert [c[0] for c in cur.description] == df.columns
    a, b = bag(got), bag(want)
    assert a == b, f"only in Spark: {list((a - b).items())[:3]}; only in SQL: {list((b - a).items())[:3]}"
