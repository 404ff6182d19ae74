"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("applicants", "pulse_lines", "case_reports", "passengers", "reviews", "books",
          "digit_images", "car_listings", "tobacco_tests", "file_lines")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or a == b
    return a == b


def rows_of(df_pd: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df_pd[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, root: str, sql: str, tol: float = 1e-9, columns=None):
    got_pd = spark_df.toPandas()
    columns = list(columns or got_pd.columns)
    want_pd = duck(root, sql)
    assert list(want_pd.columns)[: len(columns)] == columns or set(columns) <= set(want_pd.columns), (
        f"columns differ: {list(want_pd.columns)} vs {columns}")
    got = sorted(rows_of(got_pd, columns), key=_sort_key)
    want = sorted(rows_of(want_pd, columns), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n spark {g}\n duck  {w}"


def _sort_key(row):
    return tuple((v is None, _round_key(v)) for v in row)


def _round_key(v):
    if isinstance(v, float):
        return ("", round(v, 6))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("", float(v))
    return (str(type(v)), str(v))
