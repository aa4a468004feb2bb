"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets is read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from feedlens.session import build_session

TABLES = ("statuses", "status_lines", "tweet_lines", "track_terms")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="feedlens-test-")
    session = build_session(
        app_name="feedlens-tests", master="local[4]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoint, "spark.ui.showConsoleProgress": "false",
              "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="feedlens-case-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    return columns, rows_of([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    frame = con.execute(sql).fetchdf()
    columns = list(frame.columns)
    return columns, rows_of(frame.to_dict("records"), columns)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got, want, ordered: bool = False):
    got_cols, got_rows = got
    want_cols, want_rows = want
    assert got_cols == want_cols, (got_cols, want_cols)
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        want_rows = sorted(want_rows, key=_key)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        assert g == w, f"\n got: {g}\nwant: {w}"
