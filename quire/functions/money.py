"""Money expressions: read pound and dollar texts, round like the stored decimals.

Cleaning happens in doubles (the one-penny tolerance of the price checks is a double
comparison); values become ``decimal(10,2)`` only when they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import NUMBER_GRAMMAR, strip_text
from quire.schemas import MONEY, MONEY_BOUND

# Fixed exchange rate applied to dollar prices.
USD_TO_GBP = 0.75

# Encoding debris left by a pound sign read in the wrong character set.
MOJIBAKE = "Â"
POUND = "£"
DOLLAR = "$"

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves
_EXACT_INTEGERS = 4503599627370496.0  # 2**52: from here on every double is a whole number


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_money_text(c: Column | str) -> Column:
    """Delete every mojibake ``Â``, then strip Unicode white space."""
    return strip_text(F.replace(_col(c), F.lit(MOJIBAKE), F.lit("")))


def _number_after(text: Column, symbol: str) -> Column:
    rest = strip_text(F.replace(text, F.lit(symbol), F.lit("")))
    return F.when(rest.rlike(NUMBER_GRAMMAR), rest.try_cast("double"))


def round_cents_exact(x: Column) -> Column:
    """Round a double to 2 places by its exact binary value, ties to even.

    ``x * 100`` is rounded; Dekker's exact product recovers the rounding error, which
    decides the direction when the rounded product sits exactly on a half cent. This
    is how correctly-rounded decimal formatting (and Python's ``round``) behaves, unlike
    Spark's ``round``/``bround``, which round the shortest decimal text.

    ``x`` is referenced several times: pass a column reference, not a large expression
    (``round_cents_columns`` stages this for whole DataFrames).
    """
    y = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - y) + lo * F.lit(100.0)
    return _cents_from(x, y, err)


def _cents_from(x: Column, y: Column, err: Column) -> Column:
    floor_y = F.floor(y).cast("double")
    half = (y - floor_y) == F.lit(0.5)
    cents = (F.when(half & (err > 0), floor_y + F.lit(1.0))
             .when(half & (err < 0), floor_y)
             .otherwise(F.rint(y)))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        F.abs(y) >= F.lit(_EXACT_INTEGERS), y / F.lit(100.0)).otherwise(cents / F.lit(100.0))


def round_cents_columns(df, columns: dict[str, str]):
    """``round_cents_exact`` as successive projections: ``{output: input}`` columns.

    Each step references only columns of the step before, so no large expression is
    copied into the generated code more than once.
    """
    tmp = {o: (f"__y_{o}", f"__c_{o}", f"__hi_{o}", f"__e_{o}") for o in columns}
    df = df.withColumns({name: F.col(src) * F.lit(f) for o, src in columns.items()
                         for name, f in ((tmp[o][0], 100.0), (tmp[o][1], _SPLITTER))})
    df = df.withColumns({tmp[o][2]: F.col(tmp[o][1]) - (F.col(tmp[o][1]) - F.col(src))
                         for o, src in columns.items()})
    df = df.withColumns({tmp[o][3]: (F.col(tmp[o][2]) * F.lit(100.0) - F.col(tmp[o][0]))
                         + (F.col(src) - F.col(tmp[o][2])) * F.lit(100.0)
                         for o, src in columns.items()})
    df = df.withColumns({o: _cents_from(F.col(src), F.col(tmp[o][0]), F.col(tmp[o][3]))
                         for o, src in columns.items()})
    return df.drop(*[t for names in tmp.values() for t in names])


def with_pounds(df, columns, usd_rate: float = USD_TO_GBP, suffix: str = ""):
    """Convert money text columns to pounds (see ``to_pounds``) in staged projections.

    Each column ``c`` becomes ``c + suffix`` (replacing ``c`` when ``suffix`` is empty).
    """
    cols = list(columns)
    t = {c: f"__t_{c}" for c in cols}
    k = {c: f"__k_{c}" for c in cols}
    r = {c: f"__r_{c}" for c in cols}
    v = {c: f"__v_{c}" for c in cols}
    x = {c: f"__x_{c}" for c in cols}
    g = {c: f"__g_{c}" for c in cols}
    df = df.withColumns({t[c]: clean_money_text(c) for c in cols})
    df = df.withColumns({k[c]: F.when(F.col(t[c]).startswith(POUND), F.lit(POUND))
                         .when(F.col(t[c]).startswith(DOLLAR), F.lit(DOLLAR)) for c in cols})
    df = df.withColumns({r[c]: strip_text(F.replace(F.col(t[c]), F.col(k[c]), F.lit("")))
                         for c in cols})
    df = df.withColumns({v[c]: F.when(F.col(k[c]).isNotNull() & F.col(r[c]).rlike(NUMBER_GRAMMAR),
                                      F.col(r[c]).try_cast("double")) for c in cols})
    df = df.withColumns({x[c]: F.when(F.col(k[c]) == DOLLAR, F.col(v[c]) * F.lit(float(usd_rate)))
                         for c in cols})
    df = round_cents_columns(df, {g[c]: x[c] for c in cols})
    df = df.withColumns({c + suffix: F.when(F.col(k[c]) == POUND, F.col(v[c]))
                         .when(F.col(k[c]) == DOLLAR, F.col(g[c])) for c in cols})
    return df.drop(*[m[c] for m in (t, k, r, v, x, g) for c in cols])


def money_form(c: Column | str) -> Column:
    """Classify a money text: null, empty, mojibake_pound, pound, dollar or other."""
    text = _col(c)
    stripped = strip_text(text)
    return (F.when(text.isNull(), F.lit("null"))
            .when(stripped == "", F.lit("empty"))
            .when(stripped.startswith(MOJIBAKE + POUND), F.lit("mojibake_pound"))
            .when(stripped.startswith(POUND), F.lit("pound"))
            .when(stripped.startswith(DOLLAR), F.lit("dollar"))
            .otherwise(F.lit("other")))


def dollar_amount(c: Column | str) -> Column:
    """The number of a cleaned dollar text (every ``$`` removed), NULL if unreadable."""
    return _number_after(_col(c), DOLLAR)


def to_pounds(c: Column | str, usd_rate: float = USD_TO_GBP) -> Column:
    """Convert a money text to pounds as a double.

    Pounds are read unrounded; dollars are multiplied by ``usd_rate`` and rounded to the
    cent; NULL, empty or any other form (``€5.00``, ``-£5``, ``5.00``, ``£1,299.00``)
    gives NULL so that the category mean can fill it later.
    """
    text = clean_money_text(c)
    pounds = _number_after(text, POUND)
    dollars = round_cents_exact(_number_after(text, DOLLAR) * F.lit(float(usd_rate)))
    return F.when(text.startswith(POUND), pounds).when(text.startswith(DOLLAR), dollars)


def to_stored_money(c: Column | str) -> Column:
    """Round half away from zero to ``decimal(10,2)``; NULL when it does not fit."""
    return _col(c).try_cast(MONEY)


def too_large_for_storage(c: Column | str) -> Column:
    """A non-null value whose rounded magnitude reaches 10^8 (or is not finite)."""
    value = _col(c)
    return value.isNotNull() & to_stored_money(value).isNull()


def money_text(c: Column | str) -> Column:
    """A money double rounded to the cent as plain decimal text (no exponent)."""
    value = _col(c)
    return F.when(value.isNotNull(),
                  F.coalesce(value.try_cast("decimal(38,2)").cast("string"),
                             value.cast("string")))


def exceeds_money_bound(c: Column | str) -> Column:
    """A non-null money value whose cent-rounded magnitude is 10^8 or more."""
    value = _col(c)
    rounded = value.try_cast("decimal(38,2)")
    return value.isNotNull() & (rounded.isNull() | (F.abs(rounded) >= F.lit(MONEY_BOUND)))
