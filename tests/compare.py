"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("trips_2023_01", "trips_2023_02", "trips_2023_03", "zone_lookup")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, pd.Timedelta):
        return value.total_seconds()
    if isinstance(value, dt.timedelta):
        return value.total_seconds()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, float):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, columns=None) -> None:
    """Both results hold the same bag of rows (floats compared with a relative tolerance)."""
    got = spark_df.toPandas()
    cols = list(columns) if columns else list(got.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in expected.columns][: len(cols)] or columns, (
        f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    )
    got_rows = sorted(_rows(got[cols]), key=_key)
    exp_rows = sorted(_rows(expected[cols] if columns else expected), key=_key)
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows vs {len(exp_rows)} expected"
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e) and all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
