"""Order-insensitive comparison of result tables with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns):
    return [tuple(_norm(v) for v in r) for r in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key=None, rtol=1e-9, atol=1e-9):
    """Same column names and the same multiset of rows (floats within tolerance)."""
    assert sorted(got.columns) == sorted(want.columns), (sorted(got.columns), sorted(want.columns))
    cols = list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    if key:
        order = list(key) + [c for c in cols if c not in key]
    else:
        order = cols
    g = sorted(rows_of(got, order), key=_sort_key)
    w = sorted(rows_of(want, order), key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rtol, atol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
