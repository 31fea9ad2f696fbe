"""Comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            non_null = s.dropna()
            if len(non_null) and isinstance(non_null.iloc[0], (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(v))
            elif len(non_null) and isinstance(non_null.iloc[0], (bytes, bytearray, memoryview)):
                out[c] = s.map(lambda v: None if v is None else bytes(v))
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    if isinstance(v, (tuple, list, bytes)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, (float, np.floating)):
        return (1, round(v, 6))
    return (1, str(v))


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = df.apply(lambda r: tuple(_key(v) for v in r), axis=1)
    return df.iloc[sorted(range(len(df)), key=lambda i: keys.iloc[i])].reset_index(drop=True)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a_null = _is_null(a)
    b_null = _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b or str(a) == str(b)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _sorted(_normalise(actual))
    e = _sorted(_normalise(expected))
    bad = []
    for i in range(len(a)):
        for c in a.columns:
            if not _same(a.at[i, c], e.at[i, c], rel, abs_tol):
                bad.append((i, c, a.at[i, c], e.at[i, c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def spark_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def check_against_sql(spark_df, sql: str, data_dir: str, **tol):
    expected = duck(data_dir).execute(sql).df()
    assert_frames_match(spark_pandas(spark_df), expected, **tol)
