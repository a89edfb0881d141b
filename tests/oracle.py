"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalize(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.copy()
    for column in frame.columns:
        series = frame[column]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            frame[column] = series.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(series):
            frame[column] = series.astype("datetime64[us]")
        elif series.dtype == object:
            frame[column] = series.map(_plain)
        elif pd.api.types.is_float_dtype(series):
            frame[column] = series.round(9)
    return frame


def _plain(value):
    if hasattr(value, "tolist"):
        value = value.tolist()
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _plain(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    return value


def _sorted(frame: pd.DataFrame) -> pd.DataFrame:
    keyed = frame.astype(str)
    order = keyed.sort_values(list(keyed.columns)).index
    return frame.loc[order].reset_index(drop=True)


def assert_same_rows(result: DataFrame, folder: str, sql: str) -> int:
    """Same columns and the same multiset of rows; returns the row count."""
    got = _normalize(result.toPandas())
    want = _normalize(duckdb_rows(folder, sql))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got, want = _sorted(got), _sorted(want)
    for column in got.columns:
        left, right = got[column], want[column]
        if pd.api.types.is_float_dtype(left) or pd.api.types.is_float_dtype(right):
            pd.testing.assert_series_equal(left.astype(float), right.astype(float), check_names=False, rtol=1e-9)
        else:
            assert left.astype(str).tolist() == right.astype(str).tolist(), column
    return len(got)
