from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from assetlens.session import RECOMMENDED_CONF


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("assetlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="assetlens-warehouse-"))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="assetlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns, places=6):
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns, places=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall())


def assert_same_rows(df, con, sql, columns=None, places=6):
    columns = columns or [c for c in con.sql(sql).columns]
    got, want = rows_of_spark(df, columns, places), rows_of_duck(con, sql, columns, places)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
