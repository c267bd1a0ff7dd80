"""Comparison of a Spark result with expected rows, order-free and with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6)))
        else:
            out.append((3, repr(v)))
    return out


def close(a, b, rel=1e-6, absolute=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= max(absolute, rel * max(abs(fa), abs(fb)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, absolute) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, expected, columns, rel=1e-6, absolute=1e-9):
    got = sorted([tuple(_norm(r[c]) for c in columns) for r in got], key=_key)
    expected = sorted([tuple(_norm(r[c]) for c in columns) for r in expected], key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert all(close(x, y, rel, absolute) for x, y in zip(g, e)), f"{g} != {e}"
