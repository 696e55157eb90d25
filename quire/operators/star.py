"""The star schema as a whole: one flat table of it, its agreement with staging, and the
repair of books and categories that are split over several dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import strip_text
from quire.operators.constraints import FACT_KEYS

FLAT_COLUMNS = ("id", "title", "upc", "product_description", "book_url", "book_thumbnail_url",
                "no_of_reviews", "category_name", "rating_value", "availability_status",
                "product_type_name", "price", "price_excl_tax", "price_incl_tax", "tax",
                "available_quantity", "created_at")


def flat_facts(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every fact with the columns of its five dimension rows; a key that is null or matches
    nothing leaves that dimension's columns null."""
    for key, table in FACT_KEYS.items():
        fact = fact.join(dimensions[table].withColumnRenamed("id", key), key, "left")
    return fact.select(*FLAT_COLUMNS)


def load_mismatches(staging: DataFrame, details: DataFrame, fact: DataFrame) -> DataFrame:
    """Books whose details or facts do not match their staged rows.

    A book is a (title, upc); rows without upc count as one group with both null, to which
    facts without a details key belong as well. ``problem`` is ``lost`` where details or facts
    are fewer than staged rows, else ``doubled`` where details are more. Facts are counted per
    details key before the join, so a key held by very many facts moves as one row a task.
    """
    book = [F.when(F.col("upc").isNotNull(), F.col("title")).alias("title"), "upc"]
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    per_key = fact.groupBy("books_details_id").agg(F.count(F.lit(1)).alias("facts"))
    loaded = details.join(per_key, details["id"] == per_key["books_details_id"], "left")
    nothing = F.lit(None).cast("string")
    rows = (staging.select(*book, one.alias("staged"), zero.alias("details"), zero.alias("facts"))
            .union(loaded.select(*book, zero, one, F.coalesce("facts", zero)))
            .union(per_key.filter(F.col("books_details_id").isNull())
                   .select(nothing, nothing, zero, zero, "facts")))
    counts = rows.groupBy("title", "upc").agg(
        F.sum("staged").alias("staged_rows"), F.sum("details").alias("details_rows"),
        F.sum("facts").alias("fact_rows"))
    lost = F.least("details_rows", "fact_rows") < F.col("staged_rows")
    doubled = F.col("details_rows") > F.col("staged_rows")
    return (counts.withColumn("problem", F.when(lost, "lost").when(doubled, "doubled"))
            .filter(F.col("problem").isNotNull()))


def category_merge(categories: DataFrame) -> DataFrame:
    """Map each category to the one that is kept for its name: of names that differ only in
    case or surrounding white space, the one with the smallest id."""
    variants = Window.partitionBy(F.lower(strip_text("category_name")))
    kept = F.min(F.struct("id", "category_name")).over(variants)
    return (categories.withColumn("kept", kept)
            .select(F.col("id").alias("old_id"), F.col("category_name").alias("old_name"),
                    F.col("kept.id").alias("kept_id"), F.col("kept.category_name").alias("kept_name")))


def details_merge(details: DataFrame) -> DataFrame:
    """Map each details row (``old_id``) to the newest row of its book (``kept_id``), a book
    being a (title, upc). Rows without upc map to themselves."""
    newest = (details.filter(F.col("upc").isNotNull()).groupBy("title", "upc")
              .agg(F.max("id").alias("newest")))
    return (details.select("id", "title", "upc").join(newest, ["title", "upc"], "left")
            .select(F.col("id").alias("old_id"), F.coalesce("newest", "id").alias("kept_id")))


def kept_rows(dimension: DataFrame, merge: DataFrame) -> DataFrame:
    """The rows of a dimension that its merge keeps."""
    kept = merge.filter(F.col("old_id") == F.col("kept_id")).select(F.col("old_id").alias("id"))
    return dimension.join(kept, "id", "left_semi").select(*dimension.columns)


def repointed_facts(fact: DataFrame, details: DataFrame, categories: DataFrame) -> DataFrame:
    """Facts pointing at the kept rows of two merges, without those that thereby repeat.

    Facts with a details row that are equal in all columns but ``id`` become the one with the
    smallest id. Facts without one all stay, as do null and dangling keys.
    """
    columns = fact.columns
    for key, merge in (("books_details_id", details), ("category_id", categories)):
        moved = merge.select(F.col("old_id").alias(key), F.col("kept_id").alias(f"kept_{key}"))
        fact = fact.join(moved, key, "left")
    alone = F.when(F.col("kept_books_details_id").isNull(), F.col("id"))
    fact = fact.withColumns({
        "alone": alone,
        "books_details_id": F.coalesce("kept_books_details_id", "books_details_id"),
        "category_id": F.coalesce("kept_category_id", "category_id")})
    values = [c for c in columns if c != "id"]
    return fact.groupBy(*values, "alone").agg(F.min("id").alias("id")).select(*columns)
