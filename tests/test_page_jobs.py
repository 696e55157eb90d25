"""Page-store jobs: SQL-stated ones against DuckDB, readings by properties."""

from __future__ import annotations

from urllib.parse import urlsplit

import pytest

from quire.jobs import pages
from quire.oracle import duckdb_rows

from tablecheck import assert_same_rows


@pytest.mark.parametrize("name", ["page_index", "fetch_status_counts"])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    df = getattr(pages, name)(spark, tables)
    names, expected = duckdb_rows(getattr(pages, name.upper() + "_SQL"), tables)
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)


@pytest.fixture(scope="module")
def odd_reading(spark, odd_dir):
    from quire.operators import pages as ops
    from quire.session import cut_lineage
    from quire.sources.tables import read_table

    return cut_lineage(ops.counting_pages(read_table(spark, odd_dir, "catalog_pages")))


def test_cards_split_into_records_and_orphans(odd_reading):
    """Every well-formed card on a reachable page is a record or an orphan, never both."""
    from pyspark.sql import functions as F

    from quire.operators import pages as ops

    # A crawl may hold pages of several hosts with the same number; the book tells them apart.
    keys = ["crawl_id", "page_no", "card_pos", "book_url"]
    reach = ops.reachable_pages(odd_reading).select("crawl_id", F.col("url").alias("page_url"))
    good = (ops.cards(odd_reading).filter(~F.col("malformed"))
            .join(reach, ["crawl_id", "page_url"], "left_semi").select(*keys))
    recs = ops.records(odd_reading).select(*keys)
    pairs = ops.card_detail_pairs(odd_reading)
    orphans = pairs.filter(F.col("reachable") & ~F.col("usable")).select(*keys)
    assert recs.intersect(orphans).count() == 0
    assert good.exceptAll(recs.unionByName(orphans)).count() == 0
    assert recs.unionByName(orphans).exceptAll(good).count() == 0


def test_reachable_pages_form_a_prefix(odd_reading):
    from quire.operators import pages as ops

    runs = {}
    for r in ops.reachable_pages(odd_reading).collect():
        runs.setdefault((r.crawl_id, urlsplit(r.url).netloc), []).append(r.page_no)
        assert r.cards > 0
    for pages_seen in runs.values():
        assert sorted(pages_seen) == list(range(1, len(pages_seen) + 1))


def test_detail_fields_of_malformed_pages_are_empty(odd_reading):
    from pyspark.sql import functions as F

    from quire.operators import pages as ops

    bad = ops.detail_fields(odd_reading).filter(F.col("malformed"))
    assert bad.filter(F.col("category").isNotNull() | F.col("upc").isNotNull()
                      | F.col("no_of_reviews").isNotNull()).count() == 0


def test_extraction_job_logs_each_crawl(spark, odd_dir, caplog):
    from quire.jobs import crawls

    with caplog.at_level("INFO", logger="quire.jobs"):
        records = crawls.extract_catalog(spark, odd_dir)
    counted = dict(records.groupBy("crawl_id").count().collect())
    summary = crawls.crawl_summary(spark, odd_dir).collect()
    assert len(caplog.messages) == len(summary)
    for crawl in summary:
        assert crawl.records == counted.get(crawl.crawl_id, 0)
        line, = (x for x in caplog.messages if x.startswith(f"crawl {crawl.crawl_id}:"))
        assert f" {crawl.cards} cards, {crawl.records} records, " in line
