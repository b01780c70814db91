"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else ((1, round(v, 6)) if isinstance(v, float) else (1, str(v)))
        for v in row
    )


def _same(x, y, rel: float, abs_: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        if "nan" in (x, y):
            return x == y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
    return x == y


def diff(actual, expected, rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when both row lists hold the same rows, else a short description."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q, rel, abs_) for p, q in zip(x, y)):
            return f"row {x} vs expected {y}"
    return None
