"""Integrity checks that return the violating rows.

Parquet tables accept NULL in a required column and have no keys, so the constraints of
the staging table and the star schema are checked as queries before anything is written.
Each check is a filter, an aggregation with map-side combine, or an anti-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.money import exceeds_money_bound
from quire.functions.text import text_length
from quire.schemas import LENGTH_LIMITS, LOOKUPS, MONEY_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def staging_rule_violations(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows a staging load would refuse: one row per (keys, rule) with the offending value.

    Rules: ``title_null``; ``<column>_length`` for texts longer than their column
    (characters after removing trailing blanks); ``money_bound`` for a money value whose
    cent-rounded magnitude is 10^8 or more. NULLs break no length or money rule.
    """
    key_cols = [F.col(k) for k in keys]
    checks = [(F.col("title").isNull(), "title_null", F.lit(None).cast("string"))]
    for column, limit in LENGTH_LIMITS.items():
        checks.append((text_length(column) > F.lit(limit), f"{column}_length", F.col(column)))
    bound = [exceeds_money_bound(c) for c in MONEY_COLUMNS]
    first_bad = F.coalesce(*[F.when(cond, F.col(c).try_cast("decimal(38,2)").cast("string"))
                             for cond, c in zip(bound, MONEY_COLUMNS)])
    checks.append((reduce(lambda a, b: a | b, bound), "money_bound", first_bad))
    rules = F.array(*[F.when(cond, F.struct(F.lit(name).alias("rule"), value.alias("value")))
                      for cond, name, value in checks])
    return (df.select(*key_cols, F.explode(F.array_compact(rules)).alias("__v"))
            .select(*key_cols, "__v.rule", "__v.value"))


def check_not_null(df: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """(key, column_name) for every NULL among ``columns``."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(key, F.explode(F.array_compact(flags)).alias("column_name")))


def check_unique(df: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, value, rows) for non-null values held by 2+ rows."""
    return check_unique_all({table_name: (df, columns)})


def check_unique_all(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """``check_unique`` over several tables and columns in a single aggregation."""
    frames = [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"))
              for t, (df, columns) in tables.items() for c in columns]
    return (_union(frames).filter(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


# Fact key column -> dimension table it points at.
FACT_KEYS = {
    "books_details_id": "books_details",
    "category_id": "category_info",
    "rating_id": "rating_info",
    "availability_id": "availability_info",
    "product_type_id": "product_type",
}


def check_foreign_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """(fact_id, column_name, key_value) for non-null keys missing from their dimension.

    The ids of each dimension are packed into bitmaps of 32,768, so the facts, read once, meet a
    few compact rows instead of all ids. Null keys are spread over numbers that no bitmap has.
    """
    rows = fact.select(F.col("id").alias("fact_id"), *FACT_KEYS)
    for column, table in FACT_KEYS.items():
        bitmaps = (dimensions[table].filter(F.col("id").isNotNull())
                   .groupBy(F.bitmap_bucket_number("id").alias(f"{column}_block"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids")))
        nowhere = F.lit(-(2**62)) - F.pmod(F.hash("fact_id"), F.lit(1000))
        place = F.bitmap_bit_position(column)
        byte = F.conv(F.hex(F.substring("ids", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        known = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        rows = (rows.withColumn(f"{column}_block", F.coalesce(F.bitmap_bucket_number(column), nowhere))
                .join(bitmaps, f"{column}_block", "left")
                .withColumn(f"{column}_bad", F.col(column).isNotNull() & ~known)
                .drop("ids", f"{column}_block"))
    bad = F.array_compact(F.array(*[
        F.when(F.col(f"{c}_bad"), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("key_value")))
        for c in FACT_KEYS]))
    return rows.select("fact_id", F.inline(bad))


def null_lookup_values(lookups: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_id) for lookup rows whose value is NULL."""
    frames = []
    for table, column in LOOKUPS.items():
        frames.append(lookups[table].filter(F.col(column).isNull()).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("id").alias("row_id")))
    return _union(frames)


def assert_no_violations(violations: DataFrame, what: str) -> None:
    """Raise when ``violations`` has a row (a cheap ``limit(1)`` probe)."""
    found = violations.limit(5).collect()
    if found:
        raise ValueError(f"{what}: {len(found)}+ violation(s), e.g. {found[0].asDict()}")
