"""Shared fixtures: one local session, data folders, and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from gridtrace.session import DEFAULT_CONF

TABLES = ["game_runs", "game_turns", "map_cells", "llm_responses", "run_results", "model_registry"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("gridtrace-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridtrace-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of a folder as views (UTC)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat") and not isinstance(value, str):
        try:
            ts = pd.Timestamp(value)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return _normalise(value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, _normalise(v)) for k, v in value.items()))
    if hasattr(value, "item"):
        return _normalise(value.item())
    return value


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalise(None if (not isinstance(v, (list, tuple, dict)) and not hasattr(v, "tolist") and pd.isna(v)) else v) for v in rec))
    return out


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_normalise(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(df, folder: str, sql: str) -> None:
    """The Spark result and the DuckDB reference SQL hold the same multiset of rows."""
    columns = df.columns
    expected_pdf = duck(folder).execute(sql).df()
    assert list(expected_pdf.columns) == columns, (list(expected_pdf.columns), columns)
    got = sorted(spark_rows(df, columns), key=_sort_key)
    expected = sorted(rows_of_pandas(expected_pdf, columns), key=_sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
