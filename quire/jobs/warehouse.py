"""Jobs over the existing star schema and its staging table (read only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import strip_text
from quire.jobs.sqltext import strip as strip_sql
from quire.operators import constraints as checks
from quire.operators import warehouse as ops
from quire.operators.profile import union_all
from quire.schemas import LOOKUPS, WAREHOUSE_TABLES
from quire.sources.tables import read_table

LOOKUP_TABLES = tuple(LOOKUPS)


def _lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in LOOKUP_TABLES}


def _dimensions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    dims = _lookups(spark, tables_dir)
    dims["books_details"] = read_table(spark, tables_dir, "books_details")
    return dims


def _label_sql(x: str) -> str:
    return f"CASE WHEN {x} THEN 'In Stock' ELSE 'Out of Stock' END"


def dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate members of the four lookups, with the staged rows carrying each."""
    return ops.dimension_members(read_table(spark, tables_dir, "raw_books"))


DIMENSION_MEMBERS_SQL = f"""
SELECT 'category' AS dimension, category AS member, count(*) AS rows FROM raw_books WHERE category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'product_type', product_type, count(*) FROM raw_books WHERE product_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'rating', CAST(rating AS VARCHAR), count(*) FROM raw_books WHERE rating IS NOT NULL GROUP BY 2
UNION ALL SELECT 'availability', {_label_sql('availability')}, count(*) FROM raw_books GROUP BY 2"""


def new_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged values missing from each lookup, with the ids an insert would give them."""
    return ops.all_new_members(read_table(spark, tables_dir, "raw_books"),
                               _lookups(spark, tables_dir))


def _new_sql(dim: str, table: str, column: str, expr: str) -> str:
    return (f"SELECT '{dim}' AS dimension, CAST(v AS VARCHAR) AS member, "
            f"(SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY v) AS id FROM "
            f"(SELECT DISTINCT {expr} AS v FROM raw_books WHERE {expr} IS NOT NULL "
            f"AND {expr} NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL))")


NEW_DIMENSION_MEMBERS_SQL = " UNION ALL ".join([
    _new_sql("category", "category_info", "category_name", "category"),
    _new_sql("product_type", "product_type", "product_type_name", "product_type"),
    _new_sql("rating", "rating_info", "rating_value", "rating"),
    _new_sql("availability", "availability_info", "availability_status", _label_sql("availability")),
])


def rating_dimension_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating lookup after loading staging: existing ids and ids of new values."""
    ratings = read_table(spark, tables_dir, "rating_info")
    new = ops.new_members(read_table(spark, tables_dir, "raw_books"), ratings, "rating")
    old = ratings.select("rating_value", "id", F.lit(False).alias("is_new"))
    return old.unionByName(new.select("rating_value", "id", F.lit(True).alias("is_new")))


RATING_DIMENSION_IDS_SQL = f"""
SELECT rating_value, id, false AS is_new FROM rating_info
UNION ALL SELECT CAST(member AS INTEGER), id, true FROM ({_new_sql("rating", "rating_info", "rating_value", "rating")})"""


def details_dimension(spark: SparkSession, tables_dir: str, batch_ts=None) -> DataFrame:
    """Details rows for the latest staging batch, ids continuing the dimension."""
    batch = ops.batch_rows(read_table(spark, tables_dir, "raw_books"), batch_ts)
    return ops.details_rows(batch, read_table(spark, tables_dir, "books_details"))


DETAILS_DIMENSION_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM books_details) + row_number() OVER (ORDER BY id) AS id,
       id AS staging_id, title, upc, product_description, book_url, book_thumbnail_url, no_of_reviews
FROM raw_books WHERE created_at = (SELECT max(created_at) FROM raw_books)"""


def staging_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged row's lookup ids by exact value (no members are added)."""
    staged = read_table(spark, tables_dir, "raw_books")
    return ops.lookup_keys(staged, _lookups(spark, tables_dir)).select(
        "id", "category_id", "rating_id", "availability_id", "product_type_id")


STAGING_DIMENSION_KEYS_SQL = f"""
SELECT r.id, c.id AS category_id, ri.id AS rating_id, a.id AS availability_id, p.id AS product_type_id
FROM raw_books r
LEFT JOIN category_info c ON r.category = c.category_name
LEFT JOIN rating_info ri ON r.rating = ri.rating_value
LEFT JOIN availability_info a ON {_label_sql('r.availability')} = a.availability_status
LEFT JOIN product_type p ON r.product_type = p.product_type_name"""


def details_key_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book key: staged rows, existing details and the facts a build would make."""
    return ops.key_fanout(read_table(spark, tables_dir, "raw_books"),
                          read_table(spark, tables_dir, "books_details"))


DETAILS_KEY_FANOUT_SQL = """
WITH s AS (SELECT title, upc, count(*) AS m FROM raw_books WHERE upc IS NOT NULL GROUP BY ALL),
d AS (SELECT title, upc, count(*) AS d FROM books_details WHERE upc IS NOT NULL GROUP BY ALL)
SELECT s.title, s.upc, m AS staged_rows, coalesce(d, 0) AS existing_details, m * (coalesce(d, 0) + m) AS facts
FROM s LEFT JOIN d ON s.title = d.title AND s.upc = d.upc"""


# -- constraints -----------------------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows lacking a title or a value that becomes a lookup member."""
    return checks.check_not_null(read_table(spark, tables_dir, "raw_books"), "id",
                                 ("title", "category", "product_type", "rating", "availability"))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT id, '{c}' AS column_name FROM raw_books WHERE {c} IS NULL"
    for c in ("title", "category", "product_type", "rating", "availability"))

_UNIQUE_COLUMNS = {t: ("id",) for t in WAREHOUSE_TABLES}
_UNIQUE_COLUMNS.update({t: ("id", c) for t, c in LOOKUPS.items()})


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and lookup values held by two or more rows, in all seven tables."""
    return checks.check_unique_all({t: (read_table(spark, tables_dir, t), cols)
                                    for t, cols in _UNIQUE_COLUMNS.items()})


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, cols in _UNIQUE_COLUMNS.items() for c in cols)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose non-null keys point at no row of their dimension."""
    return checks.check_foreign_keys(read_table(spark, tables_dir, "books_fact"),
                                     _dimensions(spark, tables_dir))


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT id AS fact_id, '{k}' AS column_name, {k} AS key_value FROM books_fact "
    f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT id FROM {t} WHERE id IS NOT NULL)"
    for k, t in checks.FACT_KEYS.items())


def validate_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All warehouse violations: duplicate ids or values, dangling keys, NULL values."""
    tables = [t for t in WAREHOUSE_TABLES if t != "raw_books"]
    dup = checks.check_unique_all({t: (read_table(spark, tables_dir, t), _UNIQUE_COLUMNS[t])
                                   for t in tables})
    dims = _dimensions(spark, tables_dir)
    dangling = checks.check_foreign_keys(read_table(spark, tables_dir, "books_fact"), dims)
    nulls = checks.null_lookup_values({t: dims[t] for t in LOOKUP_TABLES})
    return union_all([
        dup.select(F.lit("duplicate").alias("rule"), "table_name", "column_name",
                   F.lit(None).cast("long").alias("row_id"), "value"),
        dangling.select(F.lit("dangling").alias("rule"), F.lit("books_fact").alias("table_name"),
                        "column_name", F.col("fact_id").alias("row_id"),
                        F.col("key_value").cast("string").alias("value")),
        nulls.select(F.lit("null_value").alias("rule"), "table_name", "column_name", "row_id",
                     F.lit(None).cast("string").alias("value")),
    ])


VALIDATE_WAREHOUSE_SQL = " UNION ALL ".join(
    [f"SELECT 'duplicate' AS rule, '{t}' AS table_name, '{c}' AS column_name, NULL::BIGINT AS row_id, "
     f"CAST({c} AS VARCHAR) AS value FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
     for t, cols in _UNIQUE_COLUMNS.items() if t != "raw_books" for c in cols]
    + [f"SELECT 'dangling', 'books_fact', '{k}', id, CAST({k} AS VARCHAR) FROM books_fact "
       f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT id FROM {t} WHERE id IS NOT NULL)"
       for k, t in checks.FACT_KEYS.items()]
    + [f"SELECT 'null_value', '{t}', '{c}', id, NULL FROM {t} WHERE {c} IS NULL"
       for t, c in LOOKUPS.items()])


# -- fact reports ------------------------------------------------------------------------------

def profile_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the fact table and each of the five dimensions."""
    names = ("books_fact", "books_details", "category_info", "rating_info",
             "availability_info", "product_type")
    return union_all([read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(t).alias("table_name"), "row_count") for t in names])


PROFILE_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("books_fact", "books_details", "category_info", "rating_info", "availability_info",
              "product_type"))


def category_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: facts, priced facts, price statistics and total stock."""
    facts = ops.facts_with_names(read_table(spark, tables_dir, "books_fact"),
                                 _lookups(spark, tables_dir), ("category",))
    return facts.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("facts"), F.count("price").alias("priced"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.coalesce(F.sum("available_quantity"), F.lit(0)).cast("long").alias("total_quantity"))


CATEGORY_PRICE_SUMMARY_SQL = """
SELECT c.category_name, count(*) AS facts, count(price) AS priced, avg(CAST(price AS DOUBLE)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, coalesce(sum(available_quantity), 0)::BIGINT AS total_quantity
FROM books_fact f LEFT JOIN category_info c ON f.category_id = c.id GROUP BY c.category_name"""


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per category and rating, and their share of the category's facts."""
    facts = ops.facts_with_names(read_table(spark, tables_dir, "books_fact"),
                                 _lookups(spark, tables_dir), ("category", "rating"))
    counts = facts.groupBy("category_name", "rating_value").agg(F.count(F.lit(1)).alias("facts"))
    # One row per (category, rating) pair: the window runs over an already aggregated table.
    total = F.sum("facts").over(Window.partitionBy("category_name"))
    return counts.withColumn("share", (F.col("facts") / total).cast("double"))


RATING_DISTRIBUTION_SQL = """
WITH x AS (SELECT c.category_name, r.rating_value, count(*) AS facts FROM books_fact f
           LEFT JOIN category_info c ON f.category_id = c.id LEFT JOIN rating_info r ON f.rating_id = r.id
           GROUP BY ALL)
SELECT category_name, rating_value, facts, facts / sum(facts) OVER (PARTITION BY category_name) AS share FROM x"""


def stock_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: facts in stock, out of stock, unknown, and the stock they carry."""
    facts = ops.facts_with_names(read_table(spark, tables_dir, "books_fact"),
                                 _lookups(spark, tables_dir), ("category", "availability"))
    status = F.col("availability_status")
    in_stock = F.coalesce(status == "In Stock", F.lit(False))
    return facts.groupBy("category_name").agg(
        F.count_if(in_stock).alias("in_stock"),
        F.count_if(F.coalesce(status == "Out of Stock", F.lit(False))).alias("out_of_stock"),
        F.count_if(~F.coalesce(status.isin("In Stock", "Out of Stock"), F.lit(False))).alias("unknown"),
        F.coalesce(F.sum(F.when(in_stock, F.col("available_quantity"))), F.lit(0)).cast("long")
        .alias("quantity"))


STOCK_BY_CATEGORY_SQL = """
SELECT c.category_name, count_if(coalesce(a.availability_status = 'In Stock', false)) AS in_stock,
       count_if(coalesce(a.availability_status = 'Out of Stock', false)) AS out_of_stock,
       count_if(a.availability_status IS NULL OR a.availability_status NOT IN ('In Stock', 'Out of Stock')) AS unknown,
       coalesce(sum(CASE WHEN a.availability_status = 'In Stock' THEN available_quantity END), 0)::BIGINT AS quantity
FROM books_fact f LEFT JOIN category_info c ON f.category_id = c.id
LEFT JOIN availability_info a ON f.availability_id = a.id GROUP BY c.category_name"""


def facts_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact load time: facts, facts without details, gross value and quantity."""
    fact = read_table(spark, tables_dir, "books_fact")
    return fact.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("books_details_id").isNull()).alias("no_details"),
        F.sum(F.col("price_incl_tax").cast("decimal(20,2)")).cast("decimal(20,2)").alias("gross_value"),
        F.coalesce(F.sum("available_quantity"), F.lit(0)).cast("long").alias("quantity"))


FACTS_BY_LOAD_SQL = """
SELECT created_at, count(*) AS facts, count_if(books_details_id IS NULL) AS no_details,
       CAST(sum(price_incl_tax) AS DECIMAL(20,2)) AS gross_value, coalesce(sum(available_quantity), 0)::BIGINT AS quantity
FROM books_fact GROUP BY created_at"""


def similar_category_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names that differ only in letter case or surrounding white space."""
    lookup = read_table(spark, tables_dir, "category_info")
    staged = read_table(spark, tables_dir, "raw_books")
    staged_counts = (staged.filter(F.col("category").isNotNull()).groupBy("category")
                     .agg(F.count(F.lit(1)).alias("staged_rows"))
                     .withColumnRenamed("category", "name"))
    names = (lookup.select(F.col("category_name").alias("name"), F.col("id").alias("category_id"))
             .filter(F.col("name").isNotNull())
             .join(staged_counts, "name", "full_outer"))
    folded = names.withColumn("folded", F.lower(strip_text("name")))
    groups = (folded.groupBy("folded").agg(F.count_distinct("name").alias("__names"))
              .filter(F.col("__names") > 1).select("folded"))
    return (folded.join(groups, "folded", "left_semi")
            .select("folded", "name", "category_id",
                    F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows")))


SIMILAR_CATEGORY_NAMES_SQL = f"""
WITH s AS (SELECT category AS name, count(*) AS staged_rows FROM raw_books WHERE category IS NOT NULL GROUP BY 1),
n AS (SELECT coalesce(c.category_name, s.name) AS name, c.id AS category_id, coalesce(s.staged_rows, 0) AS staged_rows
      FROM (SELECT * FROM category_info WHERE category_name IS NOT NULL) c FULL OUTER JOIN s ON c.category_name = s.name),
f AS (SELECT lower({strip_sql('name')}) AS folded, * FROM n)
SELECT folded, name, category_id, staged_rows FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(DISTINCT name) > 1)"""
