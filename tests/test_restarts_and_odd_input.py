"""Stopped loads, time zones, malformed pages and database exports."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from quire.functions import markup
from quire.jobs import loads, pages
from quire.operators.cleaning import category_means
from quire.plans import etl
from quire.plans.resume import Ledger
from quire.schemas import WAREHOUSE_TABLES
from quire.sources import store
from quire.sources.tables import read_table


def _copy(spark, source, root):
    for table in WAREHOUSE_TABLES:
        read_table(spark, source, table).write.parquet(store.store_path(root, table))


def _tables(spark, root):
    return {t: sorted(map(tuple, store.read_store_table(spark, root, t).collect()), key=repr)
            for t in WAREHOUSE_TABLES}


def test_stop_inside_an_append_leaves_no_row_out(spark, scratch, sf001):
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    for root in (whole, stopped):
        _copy(spark, sf001, root)
    loads.resume_crawl_loads(spark, sf001, whole)
    with pytest.raises(InterruptedError):
        loads.resume_crawl_loads(spark, sf001, stopped, stop_after=1)
    # As after a stop inside the next append: its intent is recorded, half its rows are there.
    ledger = Ledger(spark, stopped)
    run_id = ledger.read().filter("entry = 'planned'").first().run_id
    details = spark.read.parquet(os.path.join(stopped, "_load_plans", run_id, "category_info"))
    bounds = details.agg(F.min("id"), F.max("id")).first()
    ledger.add([(run_id, "intent", "category_info", None, None, None, None, None, *bounds)])
    store.append(details.filter("id % 2 = 0"), stopped, "category_info")
    loads.resume_crawl_loads(spark, sf001, stopped)
    assert _tables(spark, stopped) == _tables(spark, whole)


def test_one_crawl_load_knows_crawls_of_a_stopped_run(spark, scratch, sf001):
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    for root in (whole, stopped):
        _copy(spark, sf001, root)
    loads.resume_crawl_loads(spark, sf001, whole)
    with pytest.raises(InterruptedError):
        loads.resume_crawl_loads(spark, sf001, stopped, stop_after=2)
    crawl = read_table(spark, sf001, "catalog_pages").agg(F.min("crawl_id")).first()[0]
    loads.run_catalog_etl(spark, sf001, stopped, crawl, dt.datetime(2026, 8, 1))
    assert _tables(spark, stopped) == _tables(spark, whole)


def test_load_times_do_not_depend_on_the_host_time_zone(spark, scratch, sf001):
    load_ts, before = dt.datetime(2026, 8, 1, 9, 30), os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        root = os.path.join(scratch, "wh")
        _copy(spark, sf001, root)
        staged = loads.load_staging(spark, sf001, root, load_ts)
        assert {r[0] for r in staged.select(F.col("created_at").cast("string")).collect()} == {
            "2026-08-01 09:30:00"}
        facts = etl.build_star_schema(spark, root, load_ts=load_ts)
        assert facts.count() >= staged.count() > 0
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_malformed_links_and_sections_are_set_aside():
    # Made-up markup with a broken address and an unknown marked section.
    card = ('<article class="product_pod"><h3><a title="T" href="{}">T</a></h3><img src="{}">'
            '<p class="price_color">£1.00</p><p class="star-rating One"></p>'
            '<p class="instock availability">In stock</p></article>')
    html = "<![foo bar]>" + card.format("http://[x", "a") + card.format("b", "http://[y") + \
        card.format("b", "c")
    items = markup.read_listing(html, "http://x.example/catalogue/page-1.html")["items"]
    assert [item["reason"] for item in items] == [
        "card with an unreadable link", "card with an unreadable link", None]
    assert items[2]["book_url"] == "http://x.example/catalogue/b"


def test_every_fetched_listing_page_keeps_its_cards(spark, odd_dir):
    summary = pages.listing_page_summary(spark, odd_dir)
    index = pages.page_index(spark, odd_dir).filter("kind = 'listing' and status = 200")
    assert summary.count() == index.count()
    assert pages.listing_cards(spark, odd_dir).count() == summary.agg(F.sum("cards")).first()[0]


def test_means_include_values_beyond_decimals(spark):
    rows = spark.createDataFrame([("a", 1e30), ("a", 3e30), ("a", None), ("b", 0.1), ("b", 0.3)],
                                 "category string, price double")
    means = {r.category: r.price for r in category_means(rows, columns=("price",)).collect()}
    assert means == {"a": pytest.approx(2e30), "b": 0.2}
