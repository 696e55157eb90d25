"""The star schema as a whole, book histories, and what crawls still lack."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.jobs import loads, staging, star
from quire.oracle import duckdb_rows
from quire.operators import pages as page_ops
from quire.plans import extract
from quire.schemas import TABLES
from quire.sources import store
from quire.sources.tables import read_table

from pagemaker import T0, card, detail, listing, row
from tablecheck import assert_same_rows, spark_rows


@pytest.mark.parametrize("module,name", [
    (star, "flatten_star_schema"), (star, "reconcile_staging_warehouse"),
    (star, "category_name_merge"), (staging, "book_availability_history")], ids=lambda p: str(p)[-30:])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, module, name):
    tables = request.getfixturevalue(which)
    df = getattr(module, name)(spark, tables)
    names, expected = duckdb_rows(getattr(module, name.upper() + "_SQL"), tables)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_compacted_warehouse(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    for t in ("books_fact", "books_details", "category_info"):
        read_table(spark, tables, t).write.parquet(store.store_path(f"{scratch}/old", t))
    facts = loads.compact_warehouse(spark, f"{scratch}/old", f"{scratch}/new")
    names, expected = duckdb_rows(star.COMPACT_WAREHOUSE_SQL, tables)
    assert facts.columns == names
    assert_same_rows([tuple(r) for r in facts.collect()], expected)
    loads.compact_warehouse(spark, f"{scratch}/new", f"{scratch}/again")
    for t in ("books_fact", "books_details", "category_info"):
        first, second = (spark_rows(store.read_store_table(spark, f"{scratch}/{r}", t))
                         for r in ("new", "again"))
        assert first == second


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_details_history_with_late_loads(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    staged = read_table(spark, tables, "raw_books")
    # Backfilled loads have the largest ids and older times, so they arrive late.
    cuts = staged.approxQuantile("id", [0.3, 0.95], 0.0)
    for low, high in zip([-1, *cuts], [*cuts, 2**62]):
        staged.filter((F.col("id") > low) & (F.col("id") <= high)).write.mode("append").parquet(
            store.store_path(scratch, "raw_books"))
        history = loads.keep_details_history(spark, scratch, f"{scratch}/history")
    names, expected = duckdb_rows(staging.BUILD_DETAILS_HISTORY_SQL, tables)
    assert history.columns == names
    assert_same_rows([tuple(r) for r in history.collect()], expected)


def _pages(spark, rows):
    names = ("crawl_id", "url", "status", "html", "fetched_at")
    return spark.createDataFrame([dict(zip(names, r)) for r in rows], TABLES["catalog_pages"])


def test_missing_fetches(spark):
    a, b, c = (f"http://{h}.example/catalogue" for h in "abc")
    pages = _pages(spark, [
        row(1, f"{a}/page-1.html", listing([card("x", "X"), card("y", "Y"), card("z", "Z")])),
        row(1, f"{a}/page-2.html", "", 500),
        row(1, f"{a}/x/index.html", detail()),
        row(1, f"{a}/y/index.html", "", 404), row(1, f"{a}/y/index.html", "", 503, 5),
        row(1, f"{b}/page-1.html", "", 404),
        row(2, f"{c}/page-1.html", listing([card("x", "X")], next_link=False)),
        row(2, f"{c}/x/index.html", detail(table=False))])
    found = page_ops.missing_fetches(page_ops.counting_pages(pages))
    assert found.columns == ["crawl_id", "url", "kind", "status", "fetches", "cards"]
    assert_same_rows([tuple(r) for r in found.collect()], [
        (1, f"{a}/page-2.html", "listing", 500, 1, 0),
        (1, f"{a}/y/index.html", "detail", 503, 2, 1),
        (1, f"{a}/z/index.html", "detail", None, 0, 1),
        (1, f"{b}/page-1.html", "listing", 404, 1, 0)])


def test_book_lifecycle(spark):
    base = "http://a.example/catalogue"

    def crawl(number, minutes, books):
        return [row(number, f"{base}/page-1.html",
                    listing([card(u, t) for u, t in books], next_link=False), 200, minutes),
                *(row(number, f"{base}/{u}/index.html", detail(attrs=[
                    ("UPC", u), ("Availability", "In stock (1 available)"),
                    ("Number of reviews", "0")]), 200, minutes + 1) for u, _ in books)]

    # Crawl 9 is the earliest; the book u1 is missing in the middle crawl and renamed later.
    pages = _pages(spark, crawl(9, 0, [("u1", "Old"), ("u2", "Gone")])
                   + crawl(3, 100, [("u3", "New")]) + crawl(5, 200, [("u1", "Renamed"), ("u3", "New")]))
    found = extract.book_lifecycle(pages, extract.extract(pages).records)
    first, second, third = (T0 + dt.timedelta(minutes=m) for m in (0, 100, 200))
    assert_same_rows([tuple(r) for r in found.collect()], [
        ("a.example", "u1", "Renamed", 9, 5, first, third, 2, 1, True),
        ("a.example", "u2", "Gone", 9, 9, first, first, 1, 0, False),
        ("a.example", "u3", "New", 3, 5, second, third, 2, 0, True)])
