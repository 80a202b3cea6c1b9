"""Shared fixtures: one local session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from civicflow.session import build_session
    spark = build_session("civicflow-tests", master="local[4]",
                          conf={"spark.sql.shuffle.partitions": "8",
                                "spark.driver.memory": "4g"})
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="civicflow-tests-"))
    yield spark


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


TABLES = ["taxi_zones", "yellow_trips", "hail_trips", "hail_csv_lines", "buildings",
          "households", "meter_feed", "payment_feed", "price_quotes", "price_scenarios"]


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(folder, sql, digits=6):
    con = duck(folder)
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, folder, sql, digits=6, rel=1e-9):
    got, want = rows_of(df, digits), sql_rows(folder, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-6, abs=1e-6), (g, w)
            else:
                assert a == b, (g, w)
