"""Jobs over ``scraped_books``: the cleaning job and each of its steps on its own."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quire.functions.money import (USD_TO_GBP, clean_money_text, dollar_amount, money_form,
                                   round_cents_columns, with_pounds)
from quire.functions.text import availability_label, in_stock, rating_number, url_host
from quire.jobs import sqltext as q
from quire.operators import cleaning as ops
from quire.operators.constraints import staging_rule_violations
from quire.operators.keys import continue_ids
from quire.schemas import MONEY_COLUMNS
from quire.session import cut_lineage
from quire.sources.tables import read_table

log = logging.getLogger("quire.jobs")


def _scraped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scraped_books")


def _money_long(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The four money columns as (column_name, raw_text) rows."""
    return df.unpivot(list(keep), list(MONEY_COLUMNS), "column_name", "raw_text")


# -- dedup -------------------------------------------------------------------------------

def dedup_scraped_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical records: first (page_no, card_pos) and the number of copies."""
    return ops.dedup_records(_scraped(spark, tables_dir)).select("page_no", "card_pos", "copies")


DEDUP_SCRAPED_RECORDS_SQL = f"SELECT page_no, card_pos, copies FROM ({q.dedup_cte()})"


# -- money ---------------------------------------------------------------------------------

def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scraped row with its four money texts converted to pounds."""
    df = _scraped(spark, tables_dir).select("page_no", "card_pos", *MONEY_COLUMNS)
    return ops.normalize_prices(df)


NORMALIZE_PRICES_SQL = ("SELECT page_no, card_pos, "
                        + ", ".join(f"{q.pounds(c)} AS {c}" for c in q.MONEY)
                        + " FROM scraped_books")


def unparseable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money texts that convert to NULL, per column, with their frequency."""
    long = _money_long(_scraped(spark, tables_dir).select(*MONEY_COLUMNS), ())
    valued = with_pounds(long, ["raw_text"], suffix="_gbp")
    return (valued.filter(F.col("raw_text").isNotNull() & F.col("raw_text_gbp").isNull())
            .groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("occurrences")))


UNPARSEABLE_PRICES_SQL = ("SELECT column_name, raw_text, count(*) AS occurrences FROM ("
                          "UNPIVOT (SELECT price, price_excl_tax, price_incl_tax, tax FROM scraped_books) "
                          "ON price, price_excl_tax, price_incl_tax, tax "
                          "INTO NAME column_name VALUE raw_text) "
                          f"WHERE {q.pounds('raw_text')} IS NULL GROUP BY ALL")


def usd_price_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct dollar text with its amount, its pound value and its frequency."""
    long = _money_long(_scraped(spark, tables_dir).select(*MONEY_COLUMNS), ())
    texts = (long.select(clean_money_text("raw_text").alias("usd_text"))
             .filter(F.col("usd_text").startswith("$"))
             .groupBy("usd_text").agg(F.count(F.lit(1)).alias("occurrences")))
    amounts = texts.withColumn("usd", dollar_amount("usd_text")).withColumn(
        "__product", F.col("usd") * F.lit(USD_TO_GBP))
    return round_cents_columns(amounts, {"gbp": "__product"}).select(
        "usd_text", "usd", "gbp", "occurrences")


USD_PRICE_CONVERSION_SQL = f"""
WITH t AS (SELECT {q.clean_money('raw_text')} AS usd_text FROM (
  UNPIVOT (SELECT price, price_excl_tax, price_incl_tax, tax FROM scraped_books)
  ON price, price_excl_tax, price_incl_tax, tax INTO NAME column_name VALUE raw_text))
SELECT usd_text, {q.number_after('usd_text', '$')} AS usd,
       {q.cents_exact(q.number_after('usd_text', '$') + ' * 0.75')} AS gbp, count(*) AS occurrences
FROM t WHERE starts_with(usd_text, '$') GROUP BY usd_text"""


def price_currency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and money column: how often each currency form occurs and parses."""
    df = _scraped(spark, tables_dir).select(url_host("book_url").alias("host"), *MONEY_COLUMNS)
    long = with_pounds(_money_long(df, ("host",)), ["raw_text"], suffix="_gbp")
    return (long.groupBy("host", "column_name", money_form("raw_text").alias("form"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count("raw_text_gbp").alias("parsed")))


def _form_sql(x: str) -> str:
    s = q.strip(x)
    return (f"CASE WHEN {x} IS NULL THEN 'null' WHEN {s} = '' THEN 'empty' "
            f"WHEN starts_with({s}, 'Â£') THEN 'mojibake_pound' WHEN starts_with({s}, '£') THEN 'pound' "
            f"WHEN starts_with({s}, '$') THEN 'dollar' ELSE 'other' END")


PRICE_CURRENCY_COUNTS_SQL = f"""
WITH s AS (SELECT {q.host('book_url')} AS host, price, price_excl_tax, price_incl_tax, tax
  FROM scraped_books),
l AS (SELECT * FROM s UNPIVOT INCLUDE NULLS
  (raw_text FOR column_name IN (price, price_excl_tax, price_incl_tax, tax)))
SELECT host, column_name, {_form_sql('raw_text')} AS form, count(*) AS occurrences,
       count({q.pounds('raw_text')}) AS parsed
FROM l GROUP BY ALL"""


# -- codes and defaults --------------------------------------------------------------------

def rating_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scraped row's rating word and its star number."""
    return _scraped(spark, tables_dir).select(
        "page_no", "card_pos", F.col("rating").alias("rating_word"),
        rating_number("rating").alias("rating"))


RATING_NUMBERS_SQL = (f"SELECT page_no, card_pos, rating AS rating_word, {q.rating('rating')} AS rating "
                      "FROM scraped_books")


def stock_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scraped row's in-stock flag and the staging label derived from it."""
    flag = in_stock("availability")
    return _scraped(spark, tables_dir).select(
        "page_no", "card_pos", flag.alias("in_stock"), availability_label(flag).alias("label"))


STOCK_FLAGS_SQL = (f"SELECT page_no, card_pos, {q.in_stock('availability')} AS in_stock, "
                   f"CASE WHEN {q.in_stock('availability')} THEN 'In Stock' ELSE 'Out of Stock' END AS label "
                   "FROM scraped_books")


def fill_category_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scraped row with the three cleaning defaults applied."""
    df = _scraped(spark, tables_dir).select("page_no", "card_pos", "category", "product_type",
                                            "available_quantity")
    return ops.fill_defaults(df)


FILL_CATEGORY_DEFAULTS_SQL = ("SELECT page_no, card_pos, coalesce(category, 'Others') AS category, "
                              "coalesce(product_type, 'Books') AS product_type, "
                              "coalesce(available_quantity, 0) AS available_quantity FROM scraped_books")


# -- dedup, titles, means ------------------------------------------------------------------

def drop_untitled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category of the deduplicated records: rows kept and untitled rows dropped."""
    deduped = ops.dedup_records(_scraped(spark, tables_dir))
    return deduped.groupBy("category").agg(
        F.count("title").alias("kept"),
        F.count_if(F.col("title").isNull()).alias("dropped"))


DROP_UNTITLED_RECORDS_SQL = (f"SELECT category, count(title) AS kept, count_if(title IS NULL) AS dropped "
                             f"FROM ({q.dedup_cte()}) GROUP BY category")


def _titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = ops.dedup_records(_scraped(spark, tables_dir)).drop("copies")
    return ops.drop_untitled(ops.normalize_prices(deduped))


def _titled_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, category and converted money of the titled rows. Written once, since the means
    and the rows that they fill both read them."""
    return cut_lineage(_titled(spark, tables_dir).select("page_no", "card_pos", "category", *MONEY_COLUMNS))


def category_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: rows and the mean of each converted money column."""
    return ops.category_means(_titled(spark, tables_dir)).select(
        "category", "rows", *MONEY_COLUMNS)


CATEGORY_MEANS_SQL = (f"WITH {q.imputed_cte()} SELECT category, rows, m_price AS price, "
                      "m_price_excl_tax AS price_excl_tax, m_price_incl_tax AS price_incl_tax, "
                      "m_tax AS tax FROM m")


def impute_category_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each titled, deduplicated row with missing money filled by its category mean."""
    return ops.impute_category_means(_titled_money(spark, tables_dir), count_col="filled").select(
        "page_no", "card_pos", "category", *MONEY_COLUMNS, "filled")


IMPUTE_CATEGORY_MEANS_SQL = (f"WITH {q.imputed_cte()} SELECT page_no, card_pos, category, price, "
                             "price_excl_tax, price_incl_tax, tax, filled FROM i")


def price_violation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both price-check flags of each imputed row."""
    imputed = ops.impute_category_means(_titled_money(spark, tables_dir))
    return ops.flag_price_violations(imputed).select(
        "page_no", "card_pos", "net_violation", "list_violation")


PRICE_VIOLATION_FLAGS_SQL = (f"WITH {q.clean_cte()} SELECT page_no, card_pos, net_violation, "
                             "list_violation FROM f")


def count_price_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows each of the two price repairs changes."""
    imputed = ops.impute_category_means(_titled_money(spark, tables_dir))
    return imputed.agg(F.count_if(ops.net_violation()).alias("net_repairs"),
                       F.count_if(ops.list_violation()).alias("list_repairs"))


COUNT_PRICE_REPAIRS_SQL = (f"WITH {q.clean_cte()} SELECT count_if(net_violation) AS net_repairs, "
                           "count_if(list_violation) AS list_repairs FROM f")


# -- the cleaning job ----------------------------------------------------------------------

def observed_clean_catalog(spark: SparkSession, tables_dir: str):
    """The cleaned records with two observations filled in when they are computed:
    rows read (``rows_in``) and clean rows with the repair counts (``rows_clean``,
    ``net_repairs``, ``list_repairs``). Returns ``(df, read, cleaned)``."""
    read, cleaned = Observation("cleaning_input"), Observation("cleaning")
    scraped = _scraped(spark, tables_dir).observe(read, F.count(F.lit(1)).alias("rows_in"))
    flagged = ops.clean_records(scraped, with_flags=True, materialize=True).observe(
        cleaned, F.count(F.lit(1)).alias("rows_clean"),
        F.count_if("net_violation").alias("net_repairs"),
        F.count_if("list_violation").alias("list_repairs"))
    return flagged.drop("net_violation", "list_violation"), read, cleaned


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned records of the whole scraped table. Logs the row counts before and after
    and how many rows each price repair changed."""
    df, read, cleaned = observed_clean_catalog(spark, tables_dir)
    df = cut_lineage(df)
    log.info("cleaned %(rows_in)d scraped rows into %(rows_clean)d; repaired %(net_repairs)d net "
             "and %(list_repairs)d list prices", read.get | cleaned.get)
    return df


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows read, rows after dedup, clean rows and the two repair counts."""
    return ops.cleaning_counts(_scraped(spark, tables_dir))


CLEAN_CATALOG_SQL = (f"WITH {q.clean_cte()} SELECT page_no, card_pos, title, price, rating, "
                     "availability, category, book_url, book_thumbnail_url, product_description, upc, "
                     "product_type, price_excl_tax, price_incl_tax, tax, available_quantity, "
                     "no_of_reviews FROM k")


def money_for_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned money rounded to the stored two places, with values too large flagged."""
    cleaned = ops.repair_prices(ops.impute_category_means(_titled_money(spark, tables_dir)))
    return ops.round_for_storage(cleaned.select("page_no", "card_pos", *MONEY_COLUMNS))


MONEY_FOR_STORAGE_SQL = (f"WITH {q.clean_cte()}, r AS (SELECT page_no, card_pos, "
                         + ", ".join(f"{c} AS v_{c}, {q.stored(c)} AS {c}" for c in q.MONEY)
                         + " FROM k) SELECT page_no, card_pos, price, price_excl_tax, price_incl_tax, tax, ("
                         + " OR ".join(f"(v_{c} IS NOT NULL AND {c} IS NULL)" for c in q.MONEY)
                         + ") AS too_large FROM r")


def validate_staging_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging rule the cleaned batch would break, one row per row and rule."""
    cleaned = ops.clean_records(_scraped(spark, tables_dir), materialize=True)
    return staging_rule_violations(cleaned, ("page_no", "card_pos")).select(
        "page_no", "card_pos", "rule")


def _rules_sql(keys: str, source: str) -> str:
    parts = [f"SELECT {keys}, 'title_null' AS rule FROM {source} WHERE title IS NULL"]
    for col, limit in (("title", 255), ("category", 100), ("upc", 50), ("product_type", 50)):
        parts.append(f"SELECT {keys}, '{col}_length' FROM {source} "
                     f"WHERE length({q.rstrip(col)}) > {limit}")
    money = " OR ".join(f"({c} IS NOT NULL AND (TRY_CAST({c} AS DECIMAL(38,2)) IS NULL OR "
                        f"abs(TRY_CAST({c} AS DECIMAL(38,2))) >= 100000000))" for c in q.MONEY)
    parts.append(f"SELECT {keys}, 'money_bound' FROM {source} WHERE {money}")
    return " UNION ALL ".join(parts)


VALIDATE_STAGING_BATCH_SQL = f"WITH {q.clean_cte()} {_rules_sql('page_no, card_pos', 'k')}"


def staging_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial staging ids for the cleaned batch, continuing after the staged ids. Each titled row
    becomes one cleaned row, so the values themselves are not needed."""
    cleaned = _titled(spark, tables_dir).select("page_no", "card_pos")
    staged = read_table(spark, tables_dir, "raw_books").select("id")
    return continue_ids(cleaned, staged, ["page_no", "card_pos"]).select("page_no", "card_pos", "id")


STAGING_SURROGATE_KEYS_SQL = (f"WITH {q.clean_cte()} SELECT page_no, card_pos, "
                              "(SELECT coalesce(max(id), 0) FROM raw_books) + "
                              "row_number() OVER (ORDER BY page_no, card_pos) AS id FROM k")
