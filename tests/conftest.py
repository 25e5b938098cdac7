"""Shared fixtures: one local Spark session, the test data folders and a
DuckDB connection with the raw tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from plandelta.session import build_session
from plandelta.sources.exports import RAW_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    extra = {}
    session = build_session("local[8]", app_name="plandelta-tests", shuffle_partitions=8, extra=extra)
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plandelta-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def normalise_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, repr(type(x)), x if x is not None else 0) for x in t))


def _decimals(x: float) -> int:
    text = repr(x)
    return len(text.split(".")[1]) if "." in text and "e" not in text else 0


def _close(a, b) -> bool:
    """Equal, or floats one rounding step apart (a half-step value rounded
    the other way: the two engines round binary doubles differently)."""
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        step = 10.0 ** -max(_decimals(a), _decimals(b))
        return abs(a - b) <= max(1e-6, step + 1e-9) and max(_decimals(a), _decimals(b)) <= 3
    return False


def assert_same_rows(spark_df, duck_rows, columns: list[str] | None = None):
    cols = columns or spark_df.columns
    got = normalise_rows([tuple(r[c] for c in cols) for r in spark_df.collect()])
    want = normalise_rows(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"\nspark: {g}\nsql:   {w}"
