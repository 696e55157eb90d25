"""Scalar expressions on hand-derived cases and against Python's own rounding."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quire.functions.money import round_cents_columns, to_stored_money, with_pounds
from quire.functions.text import (first_integer, in_stock, parse_count, rating_number,
                                  strip_text, text_length)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _pounds(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.v for r in with_pounds(df, ["v"]).orderBy("i").collect()]


def test_pound_and_dollar_texts(spark):
    got = _pounds(spark, ["Â£51.77", "£ 5", "£-5", "£1e2", "£1.005", "£", "£1,000.00", "£5d",
                          "$10.00", "$0.02", "$0.22", "$0.66", None, "", "5.00", "€5.00", "-£5",
                          " £12.50 　", "£n/a"])
    assert got == [51.77, 5.0, -5.0, 100.0, 1.005, None, None, None,
                   7.5, 0.01, 0.17, 0.49, None, None, None, None, None, 12.5, None]


def test_dollar_rounding_equals_python_round(spark):
    rng = random.Random(7)
    cents = [rng.randrange(1, 10_000_000) for _ in range(20_000)] + list(range(1, 2001))
    texts = [f"${c // 100}.{c % 100:02d}" for c in cents]
    got = _pounds(spark, texts)
    want = [round(float(t[1:]) * 0.75, 2) for t in texts]
    assert got == want


def test_exact_cent_rounding_of_doubles(spark):
    values = [0.125, 0.375, 2.675, 1.005, 0.165, -0.125, 1e17, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r.r for r in round_cents_columns(df, {"r": "x"}).orderBy("i").collect()]
    assert got == [None if v is None else round(v, 2) for v in values]


def test_storage_rounding(spark):
    got = _one_col(spark, [1.005, 2.675, 100000000.0, None], to_stored_money, "double")
    assert [None if g is None else str(g) for g in got] == ["1.01", "2.68", None, None]


def test_counts_codes_flags(spark):
    assert _one_col(spark, ["In stock (22 available)", "1,234 left", "Sold out", None,
                            "99999999999 left"], first_integer) == [22, 1, None, None, None]
    assert _one_col(spark, ["3", "+3", "-3", "3.0", "many", "", None, "1,024"],
                    parse_count) == [3, 3, -3, 0, 0, 0, 0, 0]
    assert _one_col(spark, ["Three", "three", "Zero", None, " One", "FIVE"],
                    rating_number) == [3, 0, 0, 0, 0, 0]
    assert _one_col(spark, ["In stock", "Not In stock", "In Stock", "", None, "  In stock  "],
                    in_stock) == [True, True, False, False, False, True]


def test_unicode_strip_and_length(spark):
    samples = ["\u00a0 a b\n\u3000", "\u200bx", " \u2028y\u0085"]
    assert _one_col(spark, samples, strip_text) == ["a b", "\u200bx", "y"]
    assert _one_col(spark, ["ab  ", "e\u0301\u00a0\t", "\U0001f600 "],
                    text_length) == [2, 2, 1]


def test_storage_rounding_matches_shortest_text_half_up(spark):
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(11)
    values = []
    for _ in range(20_000):
        n = rng.randrange(1, 7)
        values.append(sum(rng.randrange(1, 10**6) / 100 for _ in range(n)) / n)
    values += [x / 1000 for x in range(1, 20_000, 3)]
    got = _one_col(spark, values, to_stored_money, "double")
    want = [Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want
