"""Jobs over the star schema as a whole: a flat report table, its reconciliation with staging
and the merging of category names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.jobs.sqltext import strip as strip_sql
from quire.operators import star as ops
from quire.operators.constraints import FACT_KEYS
from quire.sources.tables import read_table


def flatten_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with the columns of its details row and its four lookup values."""
    return ops.flat_facts(read_table(spark, tables_dir, "books_fact"),
                          {t: read_table(spark, tables_dir, t) for t in FACT_KEYS.values()})


FLATTEN_STAR_SCHEMA_SQL = """
SELECT f.id, title, upc, product_description, book_url, book_thumbnail_url, no_of_reviews,
       category_name, rating_value, availability_status, product_type_name, price, price_excl_tax,
       price_incl_tax, tax, available_quantity, created_at
FROM books_fact f LEFT JOIN books_details d ON f.books_details_id = d.id
LEFT JOIN category_info c ON f.category_id = c.id LEFT JOIN rating_info r ON f.rating_id = r.id
LEFT JOIN availability_info a ON f.availability_id = a.id
LEFT JOIN product_type p ON f.product_type_id = p.id"""


def reconcile_staging_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books that reached the warehouse in part (``lost``) or more than once (``doubled``)."""
    return ops.load_mismatches(*(read_table(spark, tables_dir, t)
                                 for t in ("raw_books", "books_details", "books_fact")))


_BOOK = "CASE WHEN upc IS NOT NULL THEN title END AS title, upc"
RECONCILE_STAGING_WAREHOUSE_SQL = f"""
WITH rows AS (
  SELECT {_BOOK}, 1 AS s, 0 AS d, 0 AS f FROM raw_books
  UNION ALL SELECT {_BOOK}, 0, 1, 0 FROM books_details
  UNION ALL SELECT {_BOOK}, 0, 0, 1 FROM books_fact f LEFT JOIN books_details d ON f.books_details_id = d.id
            WHERE d.id IS NOT NULL OR f.books_details_id IS NULL),
counts AS (SELECT title, upc, CAST(sum(s) AS BIGINT) AS staged_rows, CAST(sum(d) AS BIGINT) AS details_rows,
                  CAST(sum(f) AS BIGINT) AS fact_rows FROM rows GROUP BY title, upc)
SELECT *, CASE WHEN least(details_rows, fact_rows) < staged_rows THEN 'lost' ELSE 'doubled' END AS problem
FROM counts WHERE least(details_rows, fact_rows) < staged_rows OR details_rows > staged_rows"""


def category_name_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category with the one kept for its name, whatever the case or outer blanks."""
    return ops.category_merge(read_table(spark, tables_dir, "category_info"))


_FOLDED = f"lower({strip_sql('category_name')})"
CATEGORY_NAME_MERGE_SQL = f"""
SELECT id AS old_id, category_name AS old_name, first_value(id) OVER w AS kept_id,
       first_value(category_name) OVER w AS kept_name
FROM category_info WINDOW w AS (PARTITION BY {_FOLDED} ORDER BY id)"""

#: The facts that ``loads.compact_warehouse`` leaves.
COMPACT_WAREHOUSE_SQL = f"""
WITH d AS (SELECT id, CASE WHEN upc IS NULL THEN id ELSE max(id) OVER (PARTITION BY title, upc) END AS kept
           FROM books_details),
c AS (SELECT id, min(id) OVER (PARTITION BY {_FOLDED}) AS kept FROM category_info),
f AS (SELECT f.* EXCLUDE (books_details_id, category_id), coalesce(d.kept, f.books_details_id) AS books_details_id,
             coalesce(c.kept, f.category_id) AS category_id, CASE WHEN d.id IS NULL THEN f.id END AS alone
      FROM books_fact f LEFT JOIN d ON f.books_details_id = d.id LEFT JOIN c ON f.category_id = c.id)
SELECT min(id) AS id, books_details_id, price, price_excl_tax, price_incl_tax, tax, available_quantity,
       category_id, rating_id, availability_id, product_type_id, created_at
FROM f GROUP BY books_details_id, price, price_excl_tax, price_incl_tax, tax, available_quantity,
       category_id, rating_id, availability_id, product_type_id, created_at, alone"""
