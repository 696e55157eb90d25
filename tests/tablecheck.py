"""Compare result rows whatever their order and number types."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df):
    return normalize_rows([tuple(r) for r in df.collect()])


def assert_same_rows(actual, expected):
    a, e = normalize_rows(actual), normalize_rows(expected)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
