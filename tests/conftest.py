"""Shared fixtures: a local Spark session and DuckDB views of the raw tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from terroir.session import build_session

RAW_TABLES = ["review_export_a", "review_export_b", "radiation_stations", "geocode_responses", "country_codes"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="terroir-tests-")
    session = build_session(
        "local[4]",
        app_name="terroir-tests",
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="terroir-out-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n",)
    return ("s", v)


def _sort_key(row):
    out = []
    for kind, *val in row:
        if kind in ("d", "f"):
            out.append((kind, round(val[0], 4)))
        else:
            out.append((kind, *[repr(x) for x in val]))
    return out


def _close(a, b) -> bool:
    if a[0] != b[0] and {a[0], b[0]} <= {"d", "f", "i"}:
        a, b = ("f", float(a[1])), ("f", float(b[1]))
    if a[0] != b[0]:
        return False
    if a[0] == "d":
        return abs(a[1] - b[1]) <= 0.0100001
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns):
    """Rows equal as multisets; floats to 1e-9, rounded decimals to one cent."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs DuckDB {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        bad = [columns[j] for j, (x, y) in enumerate(zip(a, b)) if not _close(x, y)]
        assert not bad, f"row {i} differs in {bad}: {a} vs {b}"
