"""Text expressions: stripping, number reading, rating words, stock flags, URL parts.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a regex class understood by both Java and RE2.
WHITESPACE_CLASS = (r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Digits of a signed whole number, and of a decimal number with optional exponent.
INTEGER_GRAMMAR = r"^[+-]?[0-9]+$"
NUMBER_GRAMMAR = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Star-rating class words and their numbers; anything else rates 0.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

IN_STOCK_MARK = "In stock"
IN_STOCK_LABEL = "In Stock"
OUT_OF_STOCK_LABEL = "Out of Stock"

_URL_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
_URL_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"
LISTING_PATH = r"^/catalogue/page-([0-9]+)\.html$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def rstrip_text(c: Column | str) -> Column:
    """Remove trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"{WHITESPACE_CLASS}+$", "")


def first_integer(c: Column | str) -> Column:
    """First run of ASCII digits as an int; NULL when there is none or it overflows."""
    digits = F.regexp_extract(_col(c), "[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def parse_count(c: Column | str, default: int = 0) -> Column:
    """A signed whole number within 32 bits, otherwise ``default``."""
    text = _col(c)
    return F.coalesce(F.when(text.rlike(INTEGER_GRAMMAR), text.try_cast("int")),
                      F.lit(default))


def rating_number(c: Column | str) -> Column:
    """Exact, case-sensitive rating word to 1..5; anything else (NULL included) to 0."""
    word = _col(c)
    expr = None
    for name, number in RATING_WORDS.items():
        expr = (F.when(word == name, F.lit(number)) if expr is None
                else expr.when(word == name, F.lit(number)))
    return expr.otherwise(F.lit(0))


def in_stock(c: Column | str) -> Column:
    """True when the card text contains ``In stock`` (case-sensitive); NULL is false."""
    return F.coalesce(_col(c).contains(IN_STOCK_MARK), F.lit(False))


def availability_label(flag: Column | str) -> Column:
    """The availability dimension's label: ``In Stock`` for true, else ``Out of Stock``."""
    return F.when(_col(flag), F.lit(IN_STOCK_LABEL)).otherwise(F.lit(OUT_OF_STOCK_LABEL))


def coerce_quantity(c: Column | str) -> Column:
    """Missing or unreadable quantity becomes 0."""
    return F.coalesce(_col(c).try_cast("double").try_cast("int"), F.lit(0))


def url_host(c: Column | str) -> Column:
    """Host part of an absolute URL as written (no case folding, no port, no user)."""
    authority = F.regexp_extract(_col(c), _URL_AUTHORITY, 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(_col(c).rlike(_URL_AUTHORITY), host)


def url_path(c: Column | str) -> Column:
    return F.regexp_extract(_col(c), _URL_PATH, 1)


def listing_page_number(url: Column | str) -> Column:
    """N for ``/catalogue/page-N.html`` URLs (NULL if N overflows), else NULL."""
    path = url_path(url)
    return F.when(path.rlike(LISTING_PATH),
                  F.regexp_extract(path, LISTING_PATH, 1).try_cast("int"))


def page_kind(url: Column | str) -> Column:
    """``listing`` for catalogue listing paths, ``detail`` for every other page."""
    return F.when(url_path(url).rlike(LISTING_PATH), F.lit("listing")).otherwise(F.lit("detail"))


def text_length(c: Column | str) -> Column:
    """Length in code points after removing trailing blanks, as a VARCHAR column counts."""
    return F.char_length(rstrip_text(c))
