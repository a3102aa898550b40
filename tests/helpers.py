"""Comparison helpers: rows as sorted tuples with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def same_rows(spark_rows, duck_rows) -> bool:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-6 * max(1.0, abs(u), abs(v)):
                    return False
            elif u != v:
                return False
    return True
