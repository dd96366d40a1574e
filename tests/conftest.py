"""Shared fixtures: one local session and the folders of the stored tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from netsift.session import local_session

    session = local_session("netsift-tests", cores="4")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)


def duck_sql(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view; a pandas frame."""
    import duckdb

    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).df()


def sorted_frame(df, keys=None):
    """A pandas frame in a canonical row order with a fresh index."""
    keys = keys or list(df.columns)
    return df.sort_values(keys).reset_index(drop=True)


def naive_utc(df):
    """Timestamp columns as naive UTC microseconds, whichever engine produced them."""
    import pandas as pd

    df = df.copy()
    for col in df.columns:
        if isinstance(df[col].dtype, pd.DatetimeTZDtype):
            df[col] = df[col].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[col]):
            df[col] = df[col].astype("datetime64[us]")
    return df


def assert_same_rows(actual, expected, keys, float_tol=1e-9):
    """Compare two pandas frames as row sets ordered by ``keys``."""
    import pandas as pd

    assert list(actual.columns) == list(expected.columns)
    actual, expected = naive_utc(actual), naive_utc(expected)
    a = sorted_frame(actual, keys)
    e = sorted_frame(expected, keys)
    assert len(a) == len(e)
    for col in a.columns:
        if pd.api.types.is_float_dtype(a[col]) or pd.api.types.is_float_dtype(e[col]):
            assert ((a[col] - e[col]).abs().fillna(0) <= float_tol).all(), col
        else:
            left = a[col].astype(object).where(a[col].notna(), None).tolist()
            right = e[col].astype(object).where(e[col].notna(), None).tolist()
            assert left == right, col
