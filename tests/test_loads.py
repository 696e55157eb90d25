"""Staging loads, warehouse builds and resumable crawl loads on fresh stores."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quire.jobs import loads
from quire.plans import etl
from quire.schemas import CLEAN_RECORD, WAREHOUSE_TABLES
from quire.sources import store
from quire.sources.tables import read_table

T1 = dt.datetime(2026, 8, 1, 9, 0, 0)
T2 = dt.datetime(2026, 8, 2, 9, 0, 0)


def _clean_rows(spark, rows):
    """Clean records; every book here is made up for the test."""
    full = []
    for i, (title, upc, rating, price) in enumerate(rows, 1):
        full.append((1, i, title, price, rating, True, "Poetry", f"http://x.example/{i}", None,
                     "d", upc, "Books", price, price, 0.0, 1, 0))
    return spark.createDataFrame(full, CLEAN_RECORD)


def _table(spark, root, name):
    return sorted(tuple(r) for r in store.read_store_table(spark, root, name).collect())


def test_staging_ids_rounding_and_rejection(spark, scratch):
    root = os.path.join(scratch, "wh")
    first = etl.load_staging(spark, root, _clean_rows(spark, [("A", "u1", 3, 1.005)]), T1)
    assert [(r.id, str(r.price)) for r in first.collect()] == [(1, "1.01")]
    second = etl.load_staging(spark, root, _clean_rows(
        spark, [("B", "u2", 1, 2.675), ("C", "u3", 1, 3.0)]), T2)
    assert sorted((r.id, str(r.price), r.created_at) for r in second.collect()) == [
        (2, "2.68", T2), (3, "3.00", T2)]
    with pytest.raises(etl.BatchRejected):
        etl.load_staging(spark, root, _clean_rows(spark, [("x" * 256, "u9", 1, 1.0)]), T2)
    with pytest.raises(etl.BatchRejected):
        etl.load_staging(spark, root, _clean_rows(spark, [("D", "u9", 1, 1e8)]), T2)
    assert len(_table(spark, root, "raw_books")) == 3


def test_ids_of_equal_positions_do_not_depend_on_layout(spark, scratch):
    """Two hosts of one crawl list different books at the same page and position."""
    rows = spark.createDataFrame(
        [(1, 1 + i % 2, f"T{i}", 1.0, 1, True, "Poetry", f"http://h{i}.example/b", None, "d", f"u{i}",
          "Books", 1.0, 1.0, 0.0, 1, 0) for i in range(20)], CLEAN_RECORD)
    found = [sorted((r.id, r.title) for r in etl.load_staging(
        spark, os.path.join(scratch, f"wh{n}"), rows.repartition(n), T1).collect()) for n in (1, 3, 7)]
    assert found[0] == found[1] == found[2]


def test_rating_ids_follow_load_order(spark, scratch):
    root = os.path.join(scratch, "wh")
    staged = etl.load_staging(spark, root, _clean_rows(spark, [("A", "a", 3, 1.0), ("B", "b", 1, 1.0)]), T1)
    etl.build_star_schema(spark, root, load_ts=T1, batch=staged)
    staged = etl.load_staging(spark, root, _clean_rows(spark, [("C", "c", 2, 1.0), ("D", "d", 3, 1.0)]), T2)
    etl.build_star_schema(spark, root, load_ts=T2, batch=staged)
    ids = {r.rating_value: r.id for r in store.read_store_table(spark, root, "rating_info").collect()}
    assert ids == {1: 1, 3: 2, 2: 3}


def test_shared_key_fans_out_and_null_upc_has_no_details(spark, scratch):
    root = os.path.join(scratch, "wh")
    staged = etl.load_staging(spark, root, _clean_rows(
        spark, [("A", "k", 1, 1.0), ("A", "k", 2, 2.0), ("N", None, 1, 1.0)]), T1)
    facts = etl.build_star_schema(spark, root, load_ts=T1, batch=staged).collect()
    assert len(_table(spark, root, "books_details")) == 3
    assert len(facts) == 5
    assert sum(r.books_details_id is None for r in facts) == 1
    assert sorted(r.id for r in facts) == [1, 2, 3, 4, 5]


def test_all_scope_rebuild_multiplies(spark, scratch):
    root = os.path.join(scratch, "wh")
    staged = etl.load_staging(spark, root, _clean_rows(spark, [("A", "a", 1, 1.0), ("B", "b", 2, 1.0)]), T1)
    out = {(r.build, r.table_name): r.row_count
           for r in etl.rebuild_all_scope(spark, root, 2, T1).collect()}
    # Two unique books: each all-of-staging build adds a details row per staged row, and
    # the second build joins every staged row to both details rows of its book.
    assert out[(1, "books_details")] == 2 and out[(1, "books_fact")] == 2
    assert out[(2, "books_details")] == 4 and out[(2, "books_fact")] == 2 + 2 * 2
    assert out[(1, "rating_info")] == out[(2, "rating_info")] == 2
    assert staged.count() == 2


def _copy(spark, src, root):
    for t in WAREHOUSE_TABLES:
        read_table(spark, src, t).write.parquet(store.store_path(root, t))


def _snapshot(spark, root):
    return {t: _table(spark, root, t) for t in WAREHOUSE_TABLES}


def test_resume_matches_one_crawl_at_a_time_and_survives_a_stop(spark, scratch, sf001):
    pages = read_table(spark, sf001, "catalog_pages")
    order = [r.crawl_id for r in pages.groupBy("crawl_id").agg(
        F.min("fetched_at").alias("f")).orderBy("f", "crawl_id").collect()]
    last = {r.crawl_id: r.l for r in pages.groupBy("crawl_id").agg(F.max("fetched_at").alias("l")).collect()}

    seq = os.path.join(scratch, "seq")
    _copy(spark, sf001, seq)
    for crawl in order:
        try:
            loads.run_catalog_etl(spark, sf001, seq, crawl, last[crawl])
        except etl.BatchRejected:
            pass

    once = os.path.join(scratch, "once")
    _copy(spark, sf001, once)
    status = loads.resume_crawl_loads(spark, sf001, once).collect()
    assert {r.crawl_id for r in status} == set(order)

    stopped = os.path.join(scratch, "stopped")
    _copy(spark, sf001, stopped)
    with pytest.raises(InterruptedError):
        loads.resume_crawl_loads(spark, sf001, stopped, stop_after=3)
    again = loads.resume_crawl_loads(spark, sf001, stopped).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in status)
    # A further run finds nothing left to load.
    loads.resume_crawl_loads(spark, sf001, stopped)

    expected = _snapshot(spark, seq)
    assert _snapshot(spark, once) == expected
    assert _snapshot(spark, stopped) == expected


def test_one_crawl_load_finishes_after_a_stop(spark, scratch, sf001):
    pages = read_table(spark, sf001, "catalog_pages")
    first = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("f"),
                                          F.max("fetched_at").alias("l")).orderBy("f").first()
    whole = os.path.join(scratch, "whole")
    _copy(spark, sf001, whole)
    counts = {r.stage: r.row_count for r in
              loads.run_catalog_etl(spark, sf001, whole, first.crawl_id, first.l).collect()}
    assert counts["staged"] > 0 and counts["facts"] >= counts["staged"]

    stopped = os.path.join(scratch, "stopped")
    _copy(spark, sf001, stopped)
    with pytest.raises(InterruptedError):
        loads.run_catalog_etl(spark, sf001, stopped, first.crawl_id, first.l, stop_after=2)
    again = {r.stage: r.row_count for r in
             loads.run_catalog_etl(spark, sf001, stopped, first.crawl_id, first.l).collect()}
    assert again == counts
    assert _snapshot(spark, stopped) == _snapshot(spark, whole)
