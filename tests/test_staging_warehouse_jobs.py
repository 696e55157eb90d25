"""Staging and warehouse jobs against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.jobs import staging, warehouse
from quire.oracle import duckdb_rows

from tablecheck import assert_same_rows

PAIRS = [
    (staging, "profile_staging"), (staging, "staging_row_counts"),
    (staging, "price_agreement_counts"), (staging, "equal_price_rows"),
    (staging, "staging_distinct_values"), (staging, "load_batch_audit"),
    (staging, "staging_price_mismatches"), (staging, "top_reviewed_books"),
    (staging, "price_changes_between_loads"), (staging, "latest_book_snapshot"),
    (warehouse, "dimension_members"), (warehouse, "new_dimension_members"),
    (warehouse, "rating_dimension_ids"), (warehouse, "details_dimension"),
    (warehouse, "staging_dimension_keys"), (warehouse, "details_key_fanout"),
    (warehouse, "check_not_null"), (warehouse, "check_unique"),
    (warehouse, "check_foreign_keys"), (warehouse, "validate_warehouse"),
    (warehouse, "profile_warehouse"), (warehouse, "category_price_summary"),
    (warehouse, "rating_distribution"), (warehouse, "stock_by_category"),
    (warehouse, "facts_by_load"), (warehouse, "similar_category_names"),
]


@pytest.mark.parametrize("module,name", PAIRS, ids=[p[1] for p in PAIRS])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, module, name):
    tables = request.getfixturevalue(which)
    df = getattr(module, name)(spark, tables)
    names, expected = duckdb_rows(getattr(module, name.upper() + "_SQL"), tables)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def _exact_distinct(spark, tables):
    staged = spark.read.parquet(f"{tables}/raw_books.parquet")
    return {c: staged.select(F.col(c).cast("string")).dropna().distinct().count()
            for c in staging.PROFILED}


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_approx_distinct_within_tolerance(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = _exact_distinct(spark, tables)
    for row in staging.approx_distinct_profile(spark, tables).collect():
        n = exact[row.column_name]
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(row.estimate - n) <= allowed, (row, n)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_approx_quantiles_rank_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    staged = spark.read.parquet(f"{tables}/raw_books.parquet")
    values = {}
    for r in staged.filter(F.col("price_incl_tax").isNotNull()).collect():
        values.setdefault(r.category, []).append(r.price_incl_tax)
    out = staging.approx_price_quantiles(spark, tables).collect()
    assert {r.category for r in out} == set(values)
    for r in out:
        prices = sorted(values[r.category])
        n = len(prices)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            lo = prices.index(q) + 1
            hi = n - prices[::-1].index(q)
            target = p * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (r.category, p, q)


@pytest.mark.parametrize("name", ["upc_title_conflicts", "category_price_by_load"])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_audit_matches_sql(spark, request, which, name):
    from quire.jobs import audits

    tables = request.getfixturevalue(which)
    df = getattr(audits, name)(spark, tables)
    names, expected = duckdb_rows(getattr(audits, name.upper() + "_SQL"), tables)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_duplicate_fetch_report_matches_sql(spark, odd_dir, sf01):
    from quire.jobs import audits

    for tables in (odd_dir, sf01):
        df = audits.duplicate_fetch_report(spark, tables)
        names, expected = duckdb_rows(audits.DUPLICATE_FETCH_REPORT_SQL, tables)
        assert df.columns == names
        assert_same_rows([tuple(r) for r in df.collect()], expected)
