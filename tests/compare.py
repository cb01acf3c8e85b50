"""Comparing result rows up to float rounding."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}") if v != 0 else 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def assert_same_rows(spark_rows, expected_rows, columns):
    a, b = normalized(spark_rows, columns), normalized(expected_rows, columns)
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} only in reference, e.g. {list(only_b)[:3]}")
