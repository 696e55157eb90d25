"""Jobs that follow books through staging: identities, site prices and the worth of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.jobs.sqltext import WS, host as host_sql, strip as strip_sql
from quire.operators import books as ops
from quire.sources.tables import read_table


def resolve_book_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable book id for every staged row, whatever changes in title, UPC or page."""
    return ops.book_identities(read_table(spark, tables_dir, "raw_books"))


RESOLVE_BOOK_IDENTITIES_SQL = f"""
WITH RECURSIVE keys AS (
  SELECT id, 'upc' AS kind, upc AS value FROM raw_books WHERE {strip_sql('upc')} <> ''
  UNION ALL SELECT id, 'url', book_url FROM raw_books WHERE {strip_sql('book_url')} <> ''),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM keys a JOIN keys b USING (kind, value)),
reached AS (SELECT id AS one, id AS other FROM raw_books
            UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one)
SELECT one AS id, min(other) AS book_id FROM reached GROUP BY one"""


def compare_site_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's current price of a title and how far it lies above the cheapest site."""
    return ops.site_offers(read_table(spark, tables_dir, "raw_books"))


COMPARE_SITE_PRICES_SQL = f"""
WITH keyed AS (
  SELECT nfc_normalize({strip_sql(f"regexp_replace(lower(title), '{WS}+', ' ', 'g')")}) AS title_key,
         coalesce(product_type, 'Books') AS product_type, {host_sql('book_url')} AS site, title,
         price_incl_tax AS price, created_at, id FROM raw_books),
offers AS (SELECT * FROM keyed WHERE price IS NOT NULL AND site <> '' AND title_key <> ''
           QUALIFY row_number() OVER (PARTITION BY title_key, product_type, site
                                      ORDER BY created_at DESC, id DESC) = 1)
SELECT title_key, product_type, site, title, price, count(*) OVER w AS sites,
       min(price) OVER w AS lowest_price, price - min(price) OVER w AS above_lowest
FROM offers WINDOW w AS (PARTITION BY title_key, product_type)"""


def stock_value_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stock of each category was worth after every load."""
    return ops.stock_by_load(read_table(spark, tables_dir, "raw_books"))


STOCK_VALUE_BY_LOAD_SQL = """
WITH states AS (SELECT * FROM raw_books WHERE upc IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY title, upc, created_at ORDER BY id) = 1),
spans AS (SELECT *, lead(created_at) OVER (PARTITION BY title, upc ORDER BY created_at) AS until FROM states)
SELECT l.created_at, coalesce(category, 'Others') AS category, count(*) AS books,
       CAST(sum(coalesce(available_quantity, 0)) AS BIGINT) AS units,
       CAST(sum(coalesce(available_quantity * price_incl_tax, 0)) AS DECIMAL(38,2)) AS stock_value
FROM (SELECT DISTINCT created_at FROM raw_books) l
JOIN spans s ON s.created_at <= l.created_at AND (s.until IS NULL OR s.until > l.created_at)
GROUP BY ALL"""

#: What ``loads.backfill_staging_gaps`` returns.
_KNOWN = {c: f"nullif({c}, 'Others')" if c == "category" else c for c in ops.GAP_COLUMNS}
_NEAREST = ", ".join(
    f"""CASE WHEN book_url IS NULL THEN {c} ELSE coalesce({k}, last_value({k} IGNORE NULLS) OVER before,
        first_value({k} IGNORE NULLS) OVER after, {c}) END AS {c}""" for c, k in _KNOWN.items())
BACKFILL_STAGING_GAPS_SQL = f"""
WITH f AS (SELECT id, {_NEAREST} FROM raw_books
  WINDOW before AS (PARTITION BY title, book_url ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY title, book_url ORDER BY created_at, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT f.*, {" + ".join(f"CAST(f.{c} IS DISTINCT FROM r.{c} AS INTEGER)" for c in ops.GAP_COLUMNS)} AS filled
FROM f JOIN raw_books r USING (id)"""

#: What ``loads.undo_load`` takes out by default.
UNDO_LOAD_SQL = """
WITH staged AS (SELECT * FROM raw_books WHERE created_at = (SELECT max(created_at) FROM raw_books)),
facts AS (SELECT * FROM books_fact WHERE created_at = (SELECT max(created_at) FROM books_fact)),
others AS (SELECT books_details_id FROM books_fact WHERE id NOT IN (SELECT id FROM facts)
           AND books_details_id IS NOT NULL),
unnamed AS (SELECT *, row_number() OVER (PARTITION BY title, product_description, book_url,
              book_thumbnail_url, no_of_reviews ORDER BY id DESC) AS place
            FROM books_details WHERE upc IS NULL AND id NOT IN (
              SELECT books_details_id FROM books_fact WHERE books_details_id IS NOT NULL)),
wanted AS (SELECT title, product_description, book_url, book_thumbnail_url, no_of_reviews, count(*) AS k
           FROM staged WHERE upc IS NULL GROUP BY ALL)
SELECT 'raw_books' AS table_name, id FROM staged
UNION ALL SELECT 'books_fact', id FROM facts
UNION ALL SELECT 'books_details', id FROM books_details WHERE id IN (SELECT books_details_id FROM facts)
  AND id NOT IN (SELECT books_details_id FROM others)
UNION ALL SELECT 'books_details', u.id FROM unnamed u JOIN wanted w
  ON u.title IS NOT DISTINCT FROM w.title AND u.product_description IS NOT DISTINCT FROM w.product_description
  AND u.book_url IS NOT DISTINCT FROM w.book_url AND u.book_thumbnail_url IS NOT DISTINCT FROM w.book_thumbnail_url
  AND u.no_of_reviews IS NOT DISTINCT FROM w.no_of_reviews AND u.place <= w.k"""
