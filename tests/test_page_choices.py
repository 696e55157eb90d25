"""Which fetch of a page counts, how far a crawl got, and what a site lists now."""

from __future__ import annotations

from quire.jobs.pages import PAGE_INDEX_SQL
from quire.operators import pages as ops
from quire.oracle import duckdb_rows
from quire.plans import extract
from quire.schemas import CATALOG_PAGES
from quire.sources.tables import read_table

from pagemaker import card, detail, listing, row
from tablecheck import assert_same_rows

H = "http://shop.example/catalogue/"


def reached(spark, rows):
    pages = spark.createDataFrame(rows, CATALOG_PAGES)
    return sorted(r.url[len(H):] for r in ops.reachable_pages(ops.counting_pages(pages)).collect())


def test_failed_second_url_of_a_page_number_stops_nothing(spark):
    rows = [row(1, f"{H}page-{n}.html", listing([card(f"b{n}", "B")])) for n in (1, 2, 3)]
    rows += [row(1, f"{H}page-2.html?ref=menu", "gone", 404), row(1, f"{H}page-3.html?ref=menu", listing([]))]
    assert reached(spark, rows) == ["page-1.html", "page-2.html", "page-3.html"]


def test_one_url_with_a_next_link_is_enough(spark):
    rows = [row(1, f"{H}page-1.html", listing([card("a", "A")], next_link=False)),
            row(1, f"{H}page-1.html?sort=up", listing([card("a", "A")])),
            row(1, f"{H}page-2.html", listing([card("b", "B")], next_link=False)),
            row(1, f"{H}page-3.html", listing([card("c", "C")]))]
    assert reached(spark, rows) == ["page-1.html", "page-1.html?sort=up", "page-2.html"]


def test_tied_fetches_count_by_their_greatest_markup(spark, scratch):
    texts = [listing([card("a", f"Title {i}")], next_link=i % 2 == 0) for i in range(9)]
    rows = [row(1, H + "page-1.html", text) for text in texts] + [row(1, H + "page-1.html", "zz", 500)]
    rows += [row(1, H + "x/index.html", text, status) for text, status in (("b", 404), ("c", 410), ("a", 503))]
    rows += [row(2, H + "page-1.html", texts[3]), row(2, H + "page-1.html", texts[3])]
    pages = spark.createDataFrame(rows, CATALOG_PAGES)
    counting = ops.counting_pages(pages)
    assert {(r.crawl_id, r.title) for r in ops.cards(counting).collect()} == {(1, "Title 8"), (2, "Title 3")}
    assert sorted((r.crawl_id, r.status, r.fetches) for r in counting.collect()) == [
        (1, 200, 10), (1, 410, 3), (2, 200, 2)]
    pages.write.parquet(f"{scratch}/catalog_pages.parquet")
    pages = read_table(spark, scratch, "catalog_pages")
    _, expected = duckdb_rows(PAGE_INDEX_SQL.replace("FROM catalog_pages", f"FROM '{scratch}/catalog_pages.parquet/*.parquet'"),
                              f"{scratch}/none")
    assert_same_rows([tuple(r) for r in ops.page_index(pages).collect()], expected)


def test_current_catalogue_keeps_books_until_a_full_crawl_misses_them(spark):
    def crawl(number, minutes, pages, failed=()):
        out = []
        for n, (books, next_link) in enumerate(pages, 1):
            out.append(row(number, f"{H}page-{n}.html",
                           listing([card(b, f"{b} {number}") for b in books], next_link), 200, minutes))
            out += [row(number, f"{H}{b}/index.html", detail(), 404 if b in failed else 200, minutes + 1)
                    for b in books]
        return out

    rows = crawl(7, 0, [(["a", "b", "never"], True), (["c"], False)], failed=["never"])
    rows += crawl(3, 100, [(["a"], True)])  # broke off after page 1: c and b may still be there
    rows += crawl(5, 200, [(["a", "c"], False)], failed=["a"])  # full: b is gone
    rows += [row(9, f"{H}page-1.html", "", 500, 300)]
    pages = spark.createDataFrame(rows, CATALOG_PAGES)
    found = extract.current_catalogue(pages, ops.counting_pages(pages)).collect()
    assert sorted((r.book_url[len(H):], r.listed_crawl_id, r.record_crawl_id, r.title) for r in found) == [
        ("a/index.html", 5, 3, "a 3"), ("c/index.html", 5, 5, "c 5")]
    before = spark.createDataFrame([r for r in rows if r[0] != 5], CATALOG_PAGES)
    found = extract.current_catalogue(before, ops.counting_pages(before)).collect()
    assert sorted(r.book_url[len(H):] for r in found) == ["a/index.html", "b/index.html", "c/index.html"]
