"""Fixed schemas of every table the jobs read or write.

The staging and star-schema layouts are relational:
money is ``decimal(10,2)``, ids are 64-bit, load times are wall-clock timestamps without
time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(10, 2)

# The four money columns of a record, in record order.
MONEY_COLUMNS = ("price", "price_excl_tax", "price_incl_tax", "tax")

# The fifteen fields of a scraped record, in record order.
RECORD_FIELDS = (
    "title", "price", "rating", "availability", "category", "book_url",
    "book_thumbnail_url", "product_description", "upc", "product_type",
    "price_excl_tax", "price_incl_tax", "tax", "available_quantity", "no_of_reviews",
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATALOG_PAGES = _struct(
    ("crawl_id", LongType()), ("url", StringType()), ("status", IntegerType()),
    ("html", StringType()), ("fetched_at", TimestampNTZType()),
)

SCRAPED_BOOKS = _struct(
    *[(name, StringType()) for name in RECORD_FIELDS[:13]],
    ("available_quantity", IntegerType()), ("no_of_reviews", IntegerType()),
    ("page_no", IntegerType()), ("card_pos", IntegerType()),
)

# Records extracted from a crawl: the scraped layout keyed by crawl.
CRAWL_RECORDS = _struct(
    ("crawl_id", LongType()), ("page_no", IntegerType()), ("card_pos", IntegerType()),
    *[(name, StringType()) for name in RECORD_FIELDS[:13]],
    ("available_quantity", IntegerType()), ("no_of_reviews", IntegerType()),
)

CLEAN_RECORD = _struct(
    ("page_no", IntegerType()), ("card_pos", IntegerType()), ("title", StringType()),
    ("price", DoubleType()), ("rating", IntegerType()), ("availability", BooleanType()),
    ("category", StringType()), ("book_url", StringType()), ("book_thumbnail_url", StringType()),
    ("product_description", StringType()), ("upc", StringType()), ("product_type", StringType()),
    ("price_excl_tax", DoubleType()), ("price_incl_tax", DoubleType()), ("tax", DoubleType()),
    ("available_quantity", IntegerType()), ("no_of_reviews", IntegerType()),
)

RAW_BOOKS = _struct(
    ("id", LongType()), ("title", StringType()), ("price", MONEY), ("rating", IntegerType()),
    ("availability", BooleanType()), ("category", StringType()), ("book_url", StringType()),
    ("book_thumbnail_url", StringType()), ("product_description", StringType()),
    ("upc", StringType()), ("product_type", StringType()), ("price_excl_tax", MONEY),
    ("price_incl_tax", MONEY), ("tax", MONEY), ("available_quantity", IntegerType()),
    ("no_of_reviews", IntegerType()), ("created_at", TimestampNTZType()),
)

BOOKS_DETAILS = _struct(
    ("id", LongType()), ("title", StringType()), ("upc", StringType()),
    ("product_description", StringType()), ("book_url", StringType()),
    ("book_thumbnail_url", StringType()), ("no_of_reviews", IntegerType()),
)

BOOKS_FACT = _struct(
    ("id", LongType()), ("books_details_id", LongType()), ("price", MONEY),
    ("price_excl_tax", MONEY), ("price_incl_tax", MONEY), ("tax", MONEY),
    ("available_quantity", IntegerType()), ("category_id", LongType()),
    ("rating_id", LongType()), ("availability_id", LongType()),
    ("product_type_id", LongType()), ("created_at", TimestampNTZType()),
)

CATEGORY_INFO = _struct(("id", LongType()), ("category_name", StringType()))
RATING_INFO = _struct(("id", LongType()), ("rating_value", IntegerType()))
AVAILABILITY_INFO = _struct(("id", LongType()), ("availability_status", StringType()))
PRODUCT_TYPE = _struct(("id", LongType()), ("product_type_name", StringType()))

TABLES: dict[str, StructType] = {
    "catalog_pages": CATALOG_PAGES,
    "scraped_books": SCRAPED_BOOKS,
    "raw_books": RAW_BOOKS,
    "books_details": BOOKS_DETAILS,
    "books_fact": BOOKS_FACT,
    "category_info": CATEGORY_INFO,
    "rating_info": RATING_INFO,
    "availability_info": AVAILABILITY_INFO,
    "product_type": PRODUCT_TYPE,
}

# The staging table and the six star-schema tables, in creation order.
WAREHOUSE_TABLES = ("raw_books", "product_type", "books_details", "category_info",
                    "rating_info", "availability_info", "books_fact")

# The four lookup dimensions: table -> (value column, value type name in staging).
LOOKUPS = {
    "category_info": "category_name",
    "product_type": "product_type_name",
    "rating_info": "rating_value",
    "availability_info": "availability_status",
}

# Staging column lengths enforced before a load (characters, trailing blanks removed).
LENGTH_LIMITS = {"title": 255, "category": 100, "upc": 50, "product_type": 50}

# Magnitude from which a money value no longer fits decimal(10,2).
MONEY_BOUND = 10 ** 8
