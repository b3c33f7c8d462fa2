"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import time

import duckdb
import pytest

from shoal.schemas import TABLES
from shoal.session import get_session


def pytest_configure(config):
    os.environ["TZ"] = "UTC"
    time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", 8, app="shoal-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def roots():
    base = data_root()
    return {"sf0.01": f"{base}/sf0.01", "odd": f"{base}/odd"}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= abs_ + rel * abs(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row, key_idx):
    return tuple("" if row[i] is None else str(row[i]) for i in key_idx)


def assert_same(df, sql: str, root: str, key: list[str] | None = None,
                rel: float = 1e-6, abs_: float = 1e-6):
    """Spark result equals the DuckDB oracle, keyed, with float tolerance."""
    cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    con = duck(root)
    res = con.execute(sql)
    ocols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert ocols == cols, f"columns differ: {cols} vs oracle {ocols}"
    key = key or cols
    idx = [cols.index(k) for k in key]
    assert len(got) == len(want), f"row count {len(got)} vs oracle {len(want)}"
    g = sorted(got, key=lambda r: _key(r, idx))
    w = sorted(want, key=lambda r: _key(r, idx))
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
