"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalise(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(got: list, want: list, label: str = "") -> None:
    g = sorted((tuple(normalise(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(normalise(x) for x in r) for r in want), key=_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{label}: {a} != {b}"
