"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(v):
    v = _naive(v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 6))
    return (1, str(v))


def _same(a, b, tol):
    a, b = _naive(a), _naive(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return str(a) == str(b)


def assert_same_rows(got, expected, tol=1e-6):
    got = sorted([tuple(r) for r in got], key=lambda r: [_key(v) for v in r])
    expected = sorted([tuple(r) for r in expected], key=lambda r: [_key(v) for v in r])
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y, tol) for x, y in zip(g, e)), f"{g} != {e}"
