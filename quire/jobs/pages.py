"""Jobs over the page store ``catalog_pages``: indexing, reading and pairing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.jobs import sqltext as q
from quire.operators import pages as ops
from quire.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_pages")


def _counting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counting row of every stored URL, read once and checkpointed for reuse."""
    return ops.counting_pages(_pages(spark, tables_dir))


def page_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per crawl and URL: host, kind, listing number, counting status and time."""
    return ops.page_index(_pages(spark, tables_dir))


_PATH = "regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1)"
_KIND = f"CASE WHEN regexp_matches({_PATH}, '^/catalogue/page-([0-9]+)\\.html$') THEN 'listing' ELSE 'detail' END"
_PAGE_NO = (f"CASE WHEN regexp_matches({_PATH}, '^/catalogue/page-([0-9]+)\\.html$') THEN "
            f"TRY_CAST(regexp_extract({_PATH}, '^/catalogue/page-([0-9]+)\\.html$', 1) AS INTEGER) END")

PAGE_INDEX_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY crawl_id, url
             ORDER BY fetched_at DESC, (status = 200) DESC, html DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY crawl_id, url) AS fetches FROM catalog_pages)
SELECT crawl_id, url, {q.host('url')} AS host, {_KIND} AS kind, {_PAGE_NO} AS page_no, status,
       fetched_at, fetches FROM r WHERE rn = 1"""


def fetch_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fetches per crawl, page kind and status, with distinct URLs."""
    return ops.fetch_counts(_pages(spark, tables_dir))


FETCH_STATUS_COUNTS_SQL = f"""
SELECT crawl_id, {_KIND} AS kind, status, count(*) AS fetches, count(DISTINCT url) AS urls
FROM catalog_pages GROUP BY ALL"""


def listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product card of every fetched listing page, with its read fields."""
    return ops.cards(_counting(spark, tables_dir)).select(
        "crawl_id", "page_no", F.col("page_url").alias("url"), "card_pos", "title", "price_text", "rating_word",
        "availability_text", "book_url", "book_thumbnail_url", "malformed")


def listing_page_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched listing page: cards, malformed cards and the next-page flag."""
    return ops.listing_summary(_counting(spark, tables_dir))


def detail_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched detail page: breadcrumb category, description and attribute texts."""
    return ops.detail_fields(_counting(spark, tables_dir)).drop("fetched_at", "reason")


def detail_attribute_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header and value of each detail page's attribute table."""
    return ops.attribute_pairs(_counting(spark, tables_dir))


def available_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock quantity of each well-formed detail page (0 when no number is given)."""
    fields = ops.detail_fields(_counting(spark, tables_dir)).filter(~F.col("malformed"))
    return fields.select("crawl_id", "url", "stock_text",
                         F.coalesce("available_quantity", F.lit(0)).alias("quantity"))


def reachable_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages on the unbroken run from page 1 joined by next links, per crawl."""
    return ops.reachable_pages(_counting(spark, tables_dir))


def card_detail_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well-formed card paired with its detail page's fetch in the same crawl."""
    return ops.card_detail_pairs(_counting(spark, tables_dir)).select(
        "crawl_id", "page_no", "card_pos", "book_url", "detail_status", "detail_fetched_at",
        "usable", "reachable")


def orphan_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reachable well-formed cards that yield no record, with the reason."""
    pairs = ops.card_detail_pairs(_counting(spark, tables_dir)).filter(
        F.col("reachable") & ~F.col("usable"))
    reason = (F.when(F.col("detail_status").isNull(), F.lit("missing"))
              .when(F.col("detail_status") != 200, F.lit("failed"))
              .otherwise(F.lit("malformed")))
    return pairs.select("crawl_id", "page_no", "card_pos", "book_url", reason.alias("reason"),
                        F.col("detail_status").alias("status"))


def plan_refetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each crawl must still fetch to be complete."""
    return ops.missing_fetches(_counting(spark, tables_dir))
