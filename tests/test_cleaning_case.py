"""The cleaning job on a hand-derived batch (titles and prices made up for the test)."""

from __future__ import annotations

import pytest

from quire.operators.cleaning import clean_records
from quire.operators.profile import agreement_counts
from quire.schemas import MONEY_COLUMNS, SCRAPED_BOOKS

ROWS = [  # title, category, price, excl, incl, tax
    ("A", "Poetry", "Â£10.00", "Â£8.00", "Â£10.00", "Â£2.00"),
    ("A", "Poetry", "Â£10.00", "Â£8.00", "Â£10.00", "Â£2.00"),
    ("B", "Poetry", "£20.00", "£19.00", "£20.00", "£4.00"),
    (None, "Poetry", "£900.00", "£900.00", "£900.00", "£0.00"),
    ("C", "Poetry", None, None, None, None),
    ("D", "Travel", "$10.00", "$10.00", "$10.00", "$0.00"),
    ("E", "Travel", "€5.00", "£6.00", "£6.00", "£0.00"),
    ("F", "Art", None, "£3.00", None, "£1.00"),
    ("G", None, "£5.00", "£5.00", "£5.00", "£0.00"),
    ("H", "Penny", "£10.01", "£10.00", "£10.00", "£0.00"),
    ("I", "Penny", "£20.01", "£20.00", "£20.00", "£0.00"),
]

EXPECTED = {
    "A": (10.0, 8.0, 10.0, 2.0), "B": (20.0, 16.0, 20.0, 4.0), "C": (15.0, 12.0, 15.0, 3.0),
    "D": (7.5, 7.5, 7.5, 0.0), "E": (6.0, 6.0, 6.0, 0.0), "F": (None, 3.0, None, 1.0),
    "G": (5.0, 5.0, 5.0, 0.0), "H": (10.01, 10.0, 10.0, 0.0), "I": (20.0, 20.0, 20.0, 0.0),
}


@pytest.fixture(scope="module")
def batch(spark):
    rows = []
    for pos, (title, cat, p, e, i, t) in enumerate(ROWS, 1):
        rows.append((title, p, "Three", "In stock", cat, "http://b.example/x", "http://b.example/i",
                     "d", "u", "Books", e, i, t, 1, 0, 1, pos))
    return spark.createDataFrame(rows, SCRAPED_BOOKS)


def test_clean_values(batch):
    out = clean_records(batch, with_flags=True).collect()
    got = {r.title: tuple(r[c] for c in MONEY_COLUMNS) for r in out}
    assert got == EXPECTED
    assert {r.title: r.category for r in out}["G"] == "Others"
    assert sum(r.net_violation for r in out) == 2 and sum(r.list_violation for r in out) == 2


def test_erase_option_blanks_prices_without_category(batch):
    out = {r.title: tuple(r[c] for c in MONEY_COLUMNS)
           for r in clean_records(batch, null_group="erase").collect()}
    assert out["G"] == (None, None, None, None)
    assert out["A"] == EXPECTED["A"]


def test_stored_agreement_counts(batch):
    cleaned = clean_records(batch)
    stored = cleaned.select(*[cleaned[c].cast("decimal(10,2)").alias(c) for c in MONEY_COLUMNS])
    row = agreement_counts(stored).first()
    assert (row.excl_eq_incl, row.price_eq_incl, row.price_eq_excl) == (5, 7, 4)


def test_cleaning_is_observed(spark, sf01):
    from quire.jobs.cleaning import observed_clean_catalog

    df, read, cleaned = observed_clean_catalog(spark, sf01)
    n = df.count()
    assert read.get["rows_in"] == spark.read.parquet(f"{sf01}/scraped_books.parquet").count()
    assert cleaned.get["rows_clean"] == n
    assert cleaned.get["net_repairs"] >= 0 and cleaned.get["list_repairs"] >= 0


def test_cleaning_job_logs_its_counts(spark, sf01, caplog):
    from quire.jobs.cleaning import clean_catalog, cleaning_report

    with caplog.at_level("INFO", logger="quire.jobs"):
        clean_catalog(spark, sf01)
    counts = cleaning_report(spark, sf01).first()
    assert caplog.messages == [
        f"cleaned {counts.rows_in} scraped rows into {counts.rows_clean}; repaired "
        f"{counts.net_repairs} net and {counts.list_repairs} list prices"]
