"""Compare two result sets as multisets of rows, doubles within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

REL_TOL = 1e-9


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in record))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (repr(v) if isinstance(v, float) else str(v))) for v in row)


def _exact_part(row):
    return tuple(v for v in row if not isinstance(v, float))


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual = sorted(actual, key=lambda r: _key(_exact_part(r)) + _key(r))
    expected = sorted(expected, key=lambda r: _key(_exact_part(r)) + _key(r))
    for i, (x, y) in enumerate(zip(actual, expected)):
        assert same(x, y), f"row {i}: {x} != {y}"
