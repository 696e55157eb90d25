"""Extraction round trips: render known values into pages, read them back."""

from __future__ import annotations

import pyarrow as pa
import pytest

from quire.functions import markup, pagepass
from quire.operators import pages as ops
from quire.plans import extract as plan
from quire.schemas import CATALOG_PAGES

from pagemaker import card, detail, listing, row

H = "http://shop.example/catalogue/"


def _site():
    """Crawl 1: pages 1-4 stored, page 2 lacks a next link; crawl 2: page 1 fails."""
    rows = [
        row(1, H + "page-1.html", listing([
            card("a_1", "Alpha & Co", "Â£10.00", "One"),
            card("b_2", "Beta", "$4.00", "three"),
            card("c_3", "Gamma", stock_class="outofstock availability"),
            card("d_4", None),
            card("e_5", "Eps", with_img=False),
        ])),
        row(1, H + "page-2.html", listing([card("f_6", "Zeta")], next_link=False)),
        row(1, H + "page-3.html", listing([card("g_7", "Eta")])),
        row(1, H + "page-4.html", listing([card("h_8", "Theta")], next_link=False)),
        row(1, H + "a_1/index.html", detail()),
        row(1, H + "b_2/index.html", detail(category=None, attrs=[("UPC", "x"), ("UPC", "y")])),
        row(1, H + "d_4/index.html", detail(table=False)),
        row(1, H + "f_6/index.html", detail(crumbs=False)),
        row(1, H + "g_7/index.html", detail()),
        row(2, "http://other.example/catalogue/page-1.html", "gone", status=404),
        row(2, "http://other.example/catalogue/page-1.html", listing([card("z_1", "Late")]),
            minutes=-5),
    ]
    return rows


@pytest.fixture(scope="module")
def counting(spark):
    pages = spark.createDataFrame(_site(), CATALOG_PAGES)
    return ops.counting_pages(pages).cache()


def test_reader_strips_unicode_space_and_decodes_entities():
    doc = markup.read_detail(detail(category="Travel"))
    assert doc["category"] == "Travel"
    assert doc["product_description"] == "A & B"
    assert [a["header"] for a in doc["attributes"]][:2] == ["UPC", "Product Type"]


def test_cards_fields_and_malformed(counting):
    rows = {(r.page_no, r.card_pos): r for r in ops.cards(counting).collect()}
    first = rows[(1, 1)]
    assert first.title == "Alpha & Co" and first.price_text == "Â£10.00"
    assert first.rating_word == "One" and first.availability_text == "In stock"
    assert first.book_url == H + "a_1/index.html"
    assert first.book_thumbnail_url == "http://shop.example/media/a_1.jpg"
    assert rows[(1, 2)].rating_word == "three"
    assert rows[(1, 3)].malformed and rows[(1, 3)].title is None
    assert not rows[(1, 4)].malformed and rows[(1, 4)].title is None
    assert rows[(1, 5)].malformed


def test_reachable_stops_after_missing_next(counting):
    got = sorted((r.crawl_id, r.page_no) for r in ops.reachable_pages(counting).collect())
    assert got == [(1, 1), (1, 2)]


def test_detail_fields(counting):
    rows = {r.url.rsplit("/", 2)[1]: r for r in ops.detail_fields(counting).collect()}
    a = rows["a_1"]
    assert (a.category, a.upc, a.available_quantity, a.no_of_reviews) == ("Poetry", "u1", 22, 3)
    assert rows["b_2"].category is None and rows["b_2"].upc == "y"
    assert rows["d_4"].upc is None and rows["d_4"].no_of_reviews == 0 and not rows["d_4"].malformed
    assert rows["f_6"].malformed


def test_attribute_pairs_keep_last_value(counting):
    pairs = {(r.url.rsplit("/", 2)[1], r.header): (r.value, r.occurrences)
             for r in ops.attribute_pairs(counting).collect()}
    assert pairs[("b_2", "UPC")] == ("y", 2)


def test_records_and_rejects(spark, counting):
    recs = {(r.page_no, r.card_pos): r for r in ops.records(counting).collect()}
    # Card 1 has details; card 2 details lack a category; card 4 has no table; page 2's
    # card points at a page without breadcrumb; page 3 is past the missing next link.
    assert set(recs) == {(1, 1), (1, 2), (1, 4)}
    assert recs[(1, 1)].price_excl_tax == "£8.00" and recs[(1, 1)].category == "Poetry"
    rejects = ops.rejects(counting).collect()
    kinds = sorted((r.kind, r.card_pos) for r in rejects)
    assert kinds == [("card", 3), ("card", 5), ("detail", None)]
    assert all(r.html for r in rejects)


def test_latest_fetch_wins(spark, counting):
    late = counting.filter("crawl_id = 2").collect()
    assert len(late) == 1 and late[0].status == 404 and late[0].fetches == 2


def test_summary_counts(spark, counting):
    pages = spark.createDataFrame(_site(), CATALOG_PAGES)
    s = {r.crawl_id: r for r in plan.crawl_summary(pages, counting, ops.records(counting)).collect()}
    one = s[1]
    assert (one.listing_pages, one.reachable_pages, one.cards, one.records) == (4, 2, 6, 3)
    assert (one.rejected_cards, one.rejected_details) == (2, 1)
    assert s[2].reachable_pages == 0 and s[2].records == 0


def test_a_large_batch_is_read_in_slices():
    """Each slice of about a megabyte is handed on before the next is read."""
    long_page = detail(description="word " * 80_000)  # made up for the test
    pages = [long_page] * 7 + [None, listing([card("a_1")])]
    kinds = ["detail"] * 8 + ["listing"]
    batch = pa.RecordBatch.from_pydict({
        "url": [f"{H}{i}" for i in range(9)], "status": [200] * 7 + [404, 200], "kind": kinds, "html": pages})
    parts = list(pagepass.read_pages([batch], ["url"]))
    assert [part.num_rows for part in parts] == [2, 2, 2, 3]
    rows = [row for part in parts for row in part.to_pylist()]
    assert [r["url"] for r in rows] == batch.column("url").to_pylist()
    assert [r["listing"]["cards"] if r["listing"] else None for r in rows] == [None] * 8 + [1]
