"""Order-insensitive comparison of two result sets with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math


def _key(v):
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, bool):
        return (1, float(v), "")
    if isinstance(v, (int, float)):
        return (1, float(f"{float(v):.12g}"), "")
    return (2, 0.0, str(v))


def normalize(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if isinstance(v, datetime.datetime) and v.tzinfo else v for v in r))
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def same_value(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        fa = a is None or (isinstance(a, float) and math.isnan(a))
        fb = b is None or (isinstance(b, float) and math.isnan(b))
        return fa and fb
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, rel=1e-7, abs_=1e-9):
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert same_value(u, v, rel, abs_), f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
