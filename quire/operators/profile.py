"""Profiling operators over the staging table and the warehouse.

They are scans with aggregations that Spark combines map-side, so one hot category or
load batch never lands in a single task as raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The nine staging columns the profile reports distinct values for.
PROFILED_COLUMNS = ("upc", "price", "rating", "availability", "category", "product_type",
                    "tax", "available_quantity", "no_of_reviews")

# Column pairs whose stored decimals the profile compares.
PRICE_PAIRS = {
    "excl_eq_incl": ("price_excl_tax", "price_incl_tax"),
    "price_eq_incl": ("price", "price_incl_tax"),
    "price_eq_excl": ("price", "price_excl_tax"),
}


def agreement_counts(staging: DataFrame) -> DataFrame:
    """One row: rows whose two stored decimals are both present and equal, per pair."""
    return staging.agg(*[F.count_if(F.col(a) == F.col(b)).alias(name)
                         for name, (a, b) in PRICE_PAIRS.items()])


def as_text(c: str) -> Column:
    """A stored value as text: decimals with two places, booleans true/false."""
    return F.col(c).cast("string")


def distinct_value_counts(staging: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS
                          ) -> DataFrame:
    """(column_name, value, rows) for every value of each column, NULL included.

    All columns are turned to text and unpivoted, so one aggregation serves all of them.
    """
    texts = staging.select(*[as_text(c).alias(c) for c in columns])
    long = texts.unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def staging_profile(staging: DataFrame) -> DataFrame:
    """(metric, value): rows, the three agreement counts, distinct counts of nine columns."""
    counts = distinct_value_counts(staging).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("value"))
    distinct = counts.select(F.concat(F.lit("distinct_"), "column_name").alias("metric"),
                             F.col("value").cast("long"))
    top = staging.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(F.col(a) == F.col(b)).alias(name)
                        for name, (a, b) in PRICE_PAIRS.items()])
    names = ["rows", *PRICE_PAIRS]
    top_long = top.unpivot([], names, "metric", "value").select(
        "metric", F.col("value").cast("long"))
    return top_long.unionByName(distinct)


def approx_distinct(staging: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS,
                    rsd: float = 0.01) -> DataFrame:
    """(column_name, estimate): HyperLogLog++ distinct counts of non-null values.

    The columns are unpivoted first so that one sketch per column name is merged
    map-side; nine sketches in one row would make an aggregation buffer of thousands
    of fields.
    """
    texts = staging.select(*[as_text(c).alias(c) for c in columns])
    long = texts.unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("estimate"))


def approx_quantiles(df: DataFrame, group: str, value: str,
                     probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact count of non-null values and approximate percentiles."""
    sketch = F.percentile_approx(value, list(probabilities), accuracy)
    out = (df.filter(F.col(value).isNotNull()).groupBy(group)
           .agg(F.count(value).alias("n"), sketch.alias("__q")))
    cols = [F.col("__q")[i].alias(f"q{int(round(p * 100)):02d}")
            for i, p in enumerate(probabilities)]
    return out.select(group, "n", *cols)


def row_counts_by_load(staging: DataFrame) -> DataFrame:
    """Rows and id range per load time, plus a total row with NULL load time."""
    return staging.rollup("created_at").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"),
        F.max("id").alias("last_id"))


def load_batch_audit(staging: DataFrame) -> DataFrame:
    """Per load batch: size, books, repeated keys, missing UPCs and prices, id range and
    late rows (ids above the first id of a later batch)."""
    keyed = staging.filter(F.col("upc").isNotNull())
    per_key = keyed.groupBy("created_at", "title", "upc").agg(F.count(F.lit(1)).alias("m"))
    keys = per_key.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("books"),
        F.coalesce(F.sum(F.when(F.col("m") > 1, F.col("m"))), F.lit(0)).alias(
            "repeated_key_rows"))
    batches = staging.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("upc").isNull()).alias("null_upc_rows"),
        F.count_if(F.col("price_incl_tax").isNull()).alias("null_price_rows"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    # One row per batch: the smallest first id among all later batches.
    later = Window.orderBy(F.col("created_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = batches.select("created_at", F.min("min_id").over(later).alias("__later_min"))
    late = (staging.select("created_at", "id").join(bounds, "created_at")
            .groupBy("created_at").agg(
                F.count_if(F.col("id") > F.col("__later_min")).alias("late_rows")))
    return (batches.join(keys, "created_at", "left").join(late, "created_at", "left")
            .select("created_at", "rows", F.coalesce("books", F.lit(0)).alias("books"),
                    F.coalesce("repeated_key_rows", F.lit(0)).cast("long").alias(
                        "repeated_key_rows"),
                    "null_upc_rows", "null_price_rows", "min_id", "max_id",
                    F.coalesce("late_rows", F.lit(0)).alias("late_rows")))


def price_mismatches(staging: DataFrame) -> DataFrame:
    """Rows whose stored net is not gross minus tax, or listed is not gross (exact)."""
    net_gap = F.col("price_incl_tax") - F.col("tax") - F.col("price_excl_tax")
    list_gap = F.col("price") - F.col("price_incl_tax")
    out = staging.select("id", "created_at", net_gap.alias("net_gap"),
                         list_gap.alias("list_gap"))
    return out.filter(F.coalesce(F.col("net_gap") != 0, F.lit(False))
                      | F.coalesce(F.col("list_gap") != 0, F.lit(False)))


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                  salt_of: Column, salts: int = 32) -> DataFrame:
    """First ``k`` rows per ``group`` in ``order`` (a total order), with ``rank``.

    A hot group is ranked in ``salts`` slices first; only each slice's top ``k`` goes on
    to the final per-group ranking, so no task sorts more than its slice plus k*salts rows.
    """
    sliced = df.withColumn("__salt", F.pmod(salt_of, F.lit(salts)))
    in_slice = Window.partitionBy(group, "__salt").orderBy(*order)
    candidates = sliced.withColumn("__r", F.row_number().over(in_slice)).filter(
        F.col("__r") <= k)
    overall = Window.partitionBy(group).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(overall))
            .filter(F.col("rank") <= k).drop("__salt", "__r"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
