"""Shared fixtures: one local Spark session, data folders from TEST_DATA_DIR, DuckDB comparisons."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtside.session import build_session
from courtside.sources.tables import LEAGUE_TABLES


def data_dir(scale: str) -> str:
    """Folder of one data set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="courtside-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[*]",
        app_name="courtside-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def copied_source(root: str, folder) -> str:
    """A copy of a data set's tables that a test may change."""
    target = str(folder / "source")
    os.makedirs(target)
    for name in LEAGUE_TABLES:
        shutil.copyfile(f"{root}/{name}.parquet", f"{target}/{name}.parquet")
    return target


def write_table(rows: pd.DataFrame, path: str) -> None:
    """Replace a Parquet file's rows, keeping its schema."""
    pq.write_table(pa.Table.from_pandas(rows, schema=pq.read_schema(path), preserve_index=False), path)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every delivered table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LEAGUE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _normalise(frame: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = pd.to_datetime(out[col], utc=True)
    return out.sort_values(keys, kind="mergesort").reset_index(drop=True)


def _is_null(value) -> bool:
    if value is None or value is pd.NA or value is pd.NaT:
        return True
    return isinstance(value, float) and math.isnan(value)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same keyed rows, numbers equal within tolerance, nulls equal."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual, keys)
    e = _normalise(expected, keys)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x_null = _is_null(x)
            y_null = _is_null(y)
            if x_null or y_null:
                assert x_null and y_null, (col, i, x, y, a.iloc[i].to_dict())
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, i, x, y)
            else:
                assert x == y, (col, i, x, y, a.iloc[i][keys].to_dict())
