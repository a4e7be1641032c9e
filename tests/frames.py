"""Order-insensitive comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _canon(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item"):
        return _canon(value.item())
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object)
    return [tuple(_canon(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 3):.3f}"))
        else:
            key.append((2, str(v)))
    return tuple(key)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
    label: str = "",
) -> None:
    """Both frames hold the same multiset of rows (columns matched by name)."""
    assert sorted(actual.columns) == sorted(expected.columns), (
        f"{label}: columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    )
    columns = list(expected.columns)
    left = sorted(_rows(actual, columns), key=_sort_key)
    right = sorted(_rows(expected, columns), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _same(x, y, rel, abs_tol), f"{label}: row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
