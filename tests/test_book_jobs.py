"""Books followed through staging, loads taken out, and pending batches brought in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.jobs import books, loads
from quire.operators import books as ops
from quire.oracle import duckdb_rows
from quire.plans import etl
from quire.schemas import WAREHOUSE_TABLES
from quire.sources import store
from quire.sources.tables import read_table

from tablecheck import assert_same_rows, spark_rows


def copy_tables(spark, tables, root, names=WAREHOUSE_TABLES):
    for t in names:
        read_table(spark, tables, t).write.parquet(store.store_path(root, t))
    return root


@pytest.mark.parametrize("name", ["resolve_book_identities", "compare_site_prices", "stock_value_by_load"])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    df = getattr(books, name)(spark, tables)
    names, expected = duckdb_rows(getattr(books, name.upper() + "_SQL"), tables)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_filled_staging(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    copy_tables(spark, tables, f"{scratch}/old", ["raw_books"])
    df = loads.backfill_staging_gaps(spark, f"{scratch}/old", f"{scratch}/new")
    names, expected = duckdb_rows(books.BACKFILL_STAGING_GAPS_SQL, tables)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)
    again = loads.backfill_staging_gaps(spark, f"{scratch}/new", f"{scratch}/again")
    assert again.agg(F.sum("filled")).first()[0] == 0
    old, new = (store.read_store_table(spark, f"{scratch}/{x}", "raw_books").drop(*ops.GAP_COLUMNS)
                for x in ("old", "new"))
    assert spark_rows(old) == spark_rows(new)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_undone_load(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    root = copy_tables(spark, tables, f"{scratch}/old", ["raw_books", "books_details", "books_fact"])
    df = loads.undo_load(spark, root, f"{scratch}/new")
    names, expected = duckdb_rows(books.UNDO_LOAD_SQL, tables)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)
    latest = [read_table(spark, tables, t).agg(F.max("created_at")).first()[0] for t in ("raw_books", "books_fact")]
    assert loads.undo_load(spark, f"{scratch}/new", f"{scratch}/again", *latest).count() == 0


def test_chain_of_books_and_blank_keys(spark, scratch):
    rows = [(i, f"u{i // 2}", f"p{(i + 1) // 2}") for i in range(2, 60)]  # each shares a key with the next
    rows += [(100, None, "alone"), (101, " ", None), (102, " ", ""), (103, "U2", "P1"), (1, "u29", "q")]
    staged = spark.createDataFrame(rows, "id long, upc string, book_url string")
    found = dict(map(tuple, ops.book_identities(staged).collect()))
    assert found == {i: 1 for i in range(2, 60)} | {1: 1} | {i: i for i in range(100, 104)}


def test_title_keys(spark):
    titles = ["  The  CAFÉ ", "the café", "　", None, "A  b\tC"]
    rows = spark.createDataFrame([(t,) for t in titles], "title string").select(ops.title_key("title"))
    assert [r[0] for r in rows.collect()] == ["the café", "the café", "", None, "a b c"]


def test_pending_batches_equal_single_builds(spark, odd_dir, scratch):
    one, many, stopped = (copy_tables(spark, odd_dir, f"{scratch}/{x}") for x in ("one", "many", "stopped"))
    times = [r[0] for r in read_table(spark, odd_dir, "raw_books").select("created_at").distinct()
             .orderBy("created_at").collect()][:3]
    for root in (one, many, stopped):  # three batches are enough to tell
        kept = read_table(spark, odd_dir, "raw_books").filter(F.col("created_at").isin(times))
        kept.write.mode("overwrite").parquet(store.store_path(root, "raw_books"))
    facts = [etl.build_star_schema(spark, one, batch_ts=t, load_ts=t).count() for t in times]
    report = loads.load_pending_batches(spark, many).orderBy("batch_ts").collect()
    assert [(r.batch_ts, r.details_rows, r.fact_rows) for r in report] == [
        (t, r.staged_rows, n) for t, r, n in zip(times, report, facts, strict=True)]
    with pytest.raises(InterruptedError):
        loads.load_pending_batches(spark, stopped, stop_after=6)  # details are in, facts are not
    again = loads.load_pending_batches(spark, stopped)
    assert spark_rows(again) == spark_rows(loads.load_pending_batches(spark, many))
    for t in WAREHOUSE_TABLES:
        first, *others = (spark_rows(store.read_store_table(spark, root, t)) for root in (one, many, stopped))
        assert all(rows == first for rows in others), t


def test_stopped_build_is_finished_once(spark, odd_dir, scratch):
    whole, stopped = (copy_tables(spark, odd_dir, f"{scratch}/{x}") for x in ("whole", "stopped"))
    at = dt.datetime(2026, 8, 1)
    facts = etl.build_star_schema(spark, whole, load_ts=at)
    with pytest.raises(InterruptedError):
        etl.build_star_schema(spark, stopped, load_ts=at, stop_after=6)
    assert spark_rows(etl.build_star_schema(spark, stopped, load_ts=at)) == spark_rows(facts)
    for t in WAREHOUSE_TABLES:
        assert spark_rows(store.read_store_table(spark, whole, t)) == spark_rows(
            store.read_store_table(spark, stopped, t)), t
