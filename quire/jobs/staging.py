"""Jobs over the staging table ``raw_books``: the profile, audits and book histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import profile as ops
from quire.operators.history import availability_changes, latest_rows, price_changes
from quire.sources.tables import read_table

PROFILED = ops.PROFILED_COLUMNS


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_books")


def profile_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, the three price agreement counts and nine distinct-value counts."""
    return ops.staging_profile(_staging(spark, tables_dir))


PROFILE_STAGING_SQL = (
    "SELECT 'rows' AS metric, count(*)::BIGINT AS value FROM raw_books "
    "UNION ALL SELECT 'excl_eq_incl', count_if(coalesce(price_excl_tax = price_incl_tax, false)) FROM raw_books "
    "UNION ALL SELECT 'price_eq_incl', count_if(coalesce(price = price_incl_tax, false)) FROM raw_books "
    "UNION ALL SELECT 'price_eq_excl', count_if(coalesce(price = price_excl_tax, false)) FROM raw_books "
    + " ".join(f"UNION ALL SELECT 'distinct_{c}', (SELECT count(*) FROM (SELECT DISTINCT {c} FROM raw_books))"
               for c in PROFILED))


def staging_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and id range per load time, and in total (the row with NULL load time)."""
    return ops.row_counts_by_load(_staging(spark, tables_dir))


STAGING_ROW_COUNTS_SQL = ("SELECT created_at, count(*) AS rows, min(id) AS first_id, max(id) AS last_id "
                          "FROM raw_books GROUP BY ROLLUP (created_at)")


def price_agreement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many staged rows have agreeing net/gross, listed/gross and listed/net prices."""
    return ops.agreement_counts(_staging(spark, tables_dir))


PRICE_AGREEMENT_COUNTS_SQL = ("SELECT count_if(coalesce(price_excl_tax = price_incl_tax, false)) AS excl_eq_incl, "
                              "count_if(coalesce(price = price_incl_tax, false)) AS price_eq_incl, "
                              "count_if(coalesce(price = price_excl_tax, false)) AS price_eq_excl FROM raw_books")


def equal_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose listed price equals the net price."""
    df = _staging(spark, tables_dir)
    return df.filter(F.col("price") == F.col("price_excl_tax")).select(
        "id", "title", "upc", "price", "price_excl_tax", "price_incl_tax", "tax", "created_at",
        F.coalesce(F.col("price") == F.col("price_incl_tax"), F.lit(False)).alias("also_gross"))


EQUAL_PRICE_ROWS_SQL = ("SELECT id, title, upc, price, price_excl_tax, price_incl_tax, tax, created_at, "
                        "coalesce(price = price_incl_tax, false) AS also_gross FROM raw_books "
                        "WHERE price = price_excl_tax")


def staging_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of the nine profiled columns, as text, with its row count."""
    return ops.distinct_value_counts(_staging(spark, tables_dir))


STAGING_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM raw_books GROUP BY {c}" for c in PROFILED)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts of the nine profiled columns (HyperLogLog++)."""
    return ops.approx_distinct(_staging(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of the gross price per category."""
    return ops.approx_quantiles(_staging(spark, tables_dir), "category", "price_incl_tax")


def load_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, books, repeated keys, gaps, id range and late rows of each load batch."""
    return ops.load_batch_audit(_staging(spark, tables_dir))


LOAD_BATCH_AUDIT_SQL = """
WITH k AS (SELECT created_at, title, upc, count(*) AS m FROM raw_books WHERE upc IS NOT NULL
           GROUP BY ALL),
b AS (SELECT created_at, count(*) AS rows, count_if(upc IS NULL) AS null_upc_rows,
             count_if(price_incl_tax IS NULL) AS null_price_rows, min(id) AS min_id,
             max(id) AS max_id FROM raw_books GROUP BY created_at)
SELECT b.created_at, rows,
  (SELECT count(*) FROM k WHERE k.created_at = b.created_at) AS books,
  (SELECT coalesce(sum(m), 0) FROM k WHERE k.created_at = b.created_at AND m > 1)::BIGINT AS repeated_key_rows,
  null_upc_rows, null_price_rows, min_id, max_id,
  (SELECT count(*) FROM raw_books r WHERE r.created_at = b.created_at
     AND r.id > (SELECT min(min_id) FROM b b2 WHERE b2.created_at > b.created_at)) AS late_rows
FROM b"""


def staging_price_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose stored prices still disagree, with the exact gaps."""
    return ops.price_mismatches(_staging(spark, tables_dir))


STAGING_PRICE_MISMATCHES_SQL = """
SELECT id, created_at, price_incl_tax - tax - price_excl_tax AS net_gap, price - price_incl_tax AS list_gap
FROM raw_books
WHERE coalesce(price_incl_tax - tax - price_excl_tax <> 0, false) OR coalesce(price - price_incl_tax <> 0, false)"""


def top_reviewed_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most-reviewed books of each category."""
    books = (_staging(spark, tables_dir).filter(F.col("upc").isNotNull())
             .groupBy("category", "title", "upc").agg(F.max("no_of_reviews").alias("reviews")))
    order = [F.col("reviews").desc_nulls_last(), F.col("title").asc(), F.col("upc").asc()]
    top = ops.top_per_group(books, "category", order, 5, F.xxhash64("title", "upc"))
    return top.select("category", F.col("rank").cast("int"), "title", "upc", "reviews")


TOP_REVIEWED_BOOKS_SQL = """
WITH b AS (SELECT category, title, upc, max(no_of_reviews) AS reviews FROM raw_books
           WHERE upc IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY reviews DESC NULLS LAST, title, upc) AS rank FROM b)
SELECT category, CAST(rank AS INTEGER) AS rank, title, upc, reviews FROM r WHERE rank <= 5"""


def price_changes_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a book's gross price between consecutive loads carrying it."""
    return price_changes(_staging(spark, tables_dir))


PRICE_CHANGES_BETWEEN_LOADS_SQL = """
WITH r AS (SELECT title, upc, created_at, arg_min(price_incl_tax, id) AS p FROM raw_books
           WHERE upc IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(created_at) OVER w AS previous_at, lag(p) OVER w AS old_price
      FROM r WINDOW w AS (PARTITION BY title, upc ORDER BY created_at))
SELECT title, upc, created_at, previous_at, old_price, p AS new_price, p - old_price AS change
FROM l WHERE previous_at IS NOT NULL AND p IS DISTINCT FROM old_price"""


def latest_book_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's most recent staged row, with the number of loads that carried it."""
    return latest_rows(_staging(spark, tables_dir))


LATEST_BOOK_SNAPSHOT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY title, upc ORDER BY created_at DESC, id DESC) AS rn,
                  count(DISTINCT created_at) OVER (PARTITION BY title, upc) AS loads
           FROM raw_books WHERE upc IS NOT NULL)
SELECT title, upc, id, price, rating, availability, category, book_url, book_thumbnail_url,
       product_description, product_type, price_excl_tax, price_incl_tax, tax, available_quantity,
       no_of_reviews, created_at, loads FROM r WHERE rn = 1"""


def book_availability_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load in which a book came into stock or went out of it."""
    return availability_changes(_staging(spark, tables_dir))


BOOK_AVAILABILITY_HISTORY_SQL = """
WITH r AS (SELECT title, upc, created_at, coalesce(availability, false) AS in_stock, available_quantity AS q
           FROM raw_books WHERE upc IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY title, upc, created_at ORDER BY id) = 1),
l AS (SELECT *, lag(created_at) OVER w AS previous_at, lag(in_stock) OVER w AS before, lag(q) OVER w AS old_quantity
      FROM r WINDOW w AS (PARTITION BY title, upc ORDER BY created_at))
SELECT title, upc, created_at, previous_at, in_stock, old_quantity, q AS new_quantity
FROM l WHERE before <> in_stock"""

#: The table that ``loads.keep_details_history`` keeps.
BUILD_DETAILS_HISTORY_SQL = """
WITH r AS (SELECT title, upc, created_at, {'a': product_description, 'b': book_url, 'c': book_thumbnail_url,
                  'd': no_of_reviews} AS v
           FROM raw_books WHERE upc IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY title, upc, created_at ORDER BY id) = 1),
s AS (SELECT *, CAST(row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS INTEGER) AS starts
      FROM r WINDOW w AS (PARTITION BY title, upc ORDER BY created_at)),
n AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY title, upc ORDER BY created_at) AS INTEGER) AS version FROM s),
g AS (SELECT title, upc, version, arg_min(v, created_at) AS v, min(created_at) AS valid_from, count(*) AS loads
      FROM n GROUP BY title, upc, version)
SELECT title, upc, version, v.a AS product_description, v.b AS book_url, v.c AS book_thumbnail_url,
       v.d AS no_of_reviews, valid_from,
       lead(valid_from) OVER (PARTITION BY title, upc ORDER BY version) AS valid_to, loads FROM g"""
