"""Cleaning jobs against their SQL statements, on the scaled tables and the odd copy."""

from __future__ import annotations

import pytest

from quire.jobs import cleaning as jobs
from quire.oracle import duckdb_rows

from tablecheck import assert_same_rows

PAIRS = [
    ("dedup_scraped_records", jobs.DEDUP_SCRAPED_RECORDS_SQL),
    ("normalize_prices", jobs.NORMALIZE_PRICES_SQL),
    ("unparseable_prices", jobs.UNPARSEABLE_PRICES_SQL),
    ("usd_price_conversion", jobs.USD_PRICE_CONVERSION_SQL),
    ("price_currency_counts", jobs.PRICE_CURRENCY_COUNTS_SQL),
    ("rating_numbers", jobs.RATING_NUMBERS_SQL),
    ("stock_flags", jobs.STOCK_FLAGS_SQL),
    ("fill_category_defaults", jobs.FILL_CATEGORY_DEFAULTS_SQL),
    ("drop_untitled_records", jobs.DROP_UNTITLED_RECORDS_SQL),
    ("category_means", jobs.CATEGORY_MEANS_SQL),
    ("impute_category_means", jobs.IMPUTE_CATEGORY_MEANS_SQL),
    ("price_violation_flags", jobs.PRICE_VIOLATION_FLAGS_SQL),
    ("count_price_repairs", jobs.COUNT_PRICE_REPAIRS_SQL),
    ("clean_catalog", jobs.CLEAN_CATALOG_SQL),
    ("money_for_storage", jobs.MONEY_FOR_STORAGE_SQL),
    ("validate_staging_batch", jobs.VALIDATE_STAGING_BATCH_SQL),
    ("staging_surrogate_keys", jobs.STAGING_SURROGATE_KEYS_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables)
    names, expected = duckdb_rows(sql, tables)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)
