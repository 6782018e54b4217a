"""Multiset comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:020.6f}") for v in row)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NaT) else (None if (not isinstance(v, (str, bytes, list)) and pd.isna(v)) else v)) for v in rec))
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    date_only = (isinstance(a, dt.date) and not isinstance(a, dt.datetime)) or (
        isinstance(b, dt.date) and not isinstance(b, dt.datetime)
    )
    if date_only:
        return str(a)[:10] == str(b)[:10]
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Equal as multisets, numbers compared with a tolerance."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    bad = []
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(_same(p, q, rel, abs_) for p, q in zip(x, y)):
            bad.append((x, y))
            if len(bad) >= 5:
                break
    assert not bad, "rows differ, first mismatches:\n" + "\n".join(f"  got {x}\n  exp {y}" for x, y in bad)
