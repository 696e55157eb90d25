"""Cleaning operators: scraped records to clean records.

The order of the steps matters and is fixed by ``clean_records``:

1. duplicates are removed on the raw texts (so ``£1.00`` and ``Â£1.00`` differ),
2. money texts become pounds,
3. untitled rows go (they never weigh in the means),
4. gaps take the unrounded mean of the row's category (computed on converted but
   unrepaired values; rows without a category keep their values and their gaps),
5. codes become values and defaults are applied (``Others`` after imputation),
6. both price repairs read the step-4 values in one projection.

Every step is a built-in expression, a map-side-combined aggregation or a join; the
category means table has one row per category and is joined back, so Spark broadcasts
it when its measured size allows and falls back to a skew-aware sort-merge join beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.money import USD_TO_GBP, to_stored_money, too_large_for_storage, with_pounds
from quire.functions.text import coerce_quantity, in_stock, rating_number
from quire.schemas import CLEAN_RECORD, MONEY_COLUMNS, RECORD_FIELDS
from quire.session import cut_lineage

# Defaults for values a page did not provide.
DEFAULT_CATEGORY = "Others"
DEFAULT_PRODUCT_TYPE = "Books"

# Largest gap between two amounts still taken as agreement, in pounds.
PRICE_TOLERANCE = 0.01

# Exact decimal used to sum money, so a mean does not depend on summation order.
_MEAN_SUM_TYPE = "decimal(38,10)"


def dedup_records(records: DataFrame, keys: tuple[str, ...] = RECORD_FIELDS,
                  order: tuple[str, ...] = ("page_no", "card_pos"),
                  extra_group: tuple[str, ...] = ()) -> DataFrame:
    """One row per group of records equal in all ``keys`` (nulls equal).

    The group keeps the ``order`` position of its first member and counts its
    ``copies``. A hash aggregate with map-side combine, so heavily repeated records are
    collapsed before the shuffle.
    """
    group = [*extra_group, *keys]
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("__first")
    return (records.groupBy(*group)
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .select(*[F.col(f"__first.{c}").alias(c) for c in order], *group, "copies"))


def normalize_prices(df: DataFrame, columns: tuple[str, ...] = MONEY_COLUMNS,
                     usd_rate: float = USD_TO_GBP) -> DataFrame:
    """Replace each money text column with its value in pounds (double or NULL)."""
    return with_pounds(df, columns, usd_rate)


def drop_untitled(df: DataFrame) -> DataFrame:
    """Drop rows without a title; an empty title is still a title."""
    return df.filter(F.col("title").isNotNull())


def category_means(df: DataFrame, group: tuple[str, ...] = ("category",),
                   columns: tuple[str, ...] = MONEY_COLUMNS) -> DataFrame:
    """Per non-null group: ``rows`` and the mean of each money column's non-null values.

    Values are summed as exact decimals and divided once, so the mean is the same
    whatever the row order or partitioning. What a decimal can't hold of a value (all of it
    beyond 10^28, or digits past the tenth decimal) is summed beside them as a double.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        exact = F.col(c).try_cast(_MEAN_SUM_TYPE)
        rest = F.col(c) - F.coalesce(exact.cast("double"), F.lit(0.0))
        total = F.coalesce(F.try_sum(exact).cast("double"), F.sum(exact.cast("double")), F.lit(0.0))
        aggs.append(((total + F.sum(rest)) / F.count(c)).alias(c))
    not_null = None
    for g in group:
        cond = F.col(g).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return df.filter(not_null).groupBy(*group).agg(*aggs)


def impute_category_means(df: DataFrame, means: DataFrame | None = None,
                          group: tuple[str, ...] = ("category",),
                          columns: tuple[str, ...] = MONEY_COLUMNS,
                          count_col: str | None = None) -> DataFrame:
    """Fill each missing money value with its group's mean; known values stay.

    Rows whose group key is NULL find no mean and keep their gaps. With ``count_col``
    the number of values filled in the row is added.
    """
    if means is None:
        means = category_means(df, group, columns)
    renamed = means.select(*group, *[F.col(c).alias(f"__mean_{c}") for c in columns])
    joined = df.join(renamed, list(group), "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in columns}
    if count_col:
        counts = [(F.col(c).isNull() & F.col(f"__mean_{c}").isNotNull()).cast("int")
                  for c in columns]
        total = counts[0]
        for extra in counts[1:]:
            total = total + extra
        joined = joined.withColumn(count_col, total)
    return joined.withColumns(filled).drop(*[f"__mean_{c}" for c in columns])


def net_violation(tolerance: float = PRICE_TOLERANCE) -> Column:
    """Gross minus tax disagrees with net by more than ``tolerance`` (doubles)."""
    gap = (F.col("price_incl_tax") - F.col("tax")) - F.col("price_excl_tax")
    return F.coalesce(F.abs(gap) > F.lit(tolerance), F.lit(False))


def list_violation(tolerance: float = PRICE_TOLERANCE) -> Column:
    """Listed price disagrees with gross by more than ``tolerance`` (doubles)."""
    return F.coalesce(F.abs(F.col("price") - F.col("price_incl_tax")) > F.lit(tolerance),
                      F.lit(False))


def flag_price_violations(df: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    return df.withColumns({"net_violation": net_violation(tolerance),
                           "list_violation": list_violation(tolerance)})


def repair_prices(df: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Apply both repairs in one projection, each reading the unrepaired values."""
    return df.withColumns({
        "price_excl_tax": F.when(net_violation(tolerance),
                                 F.col("price_incl_tax") - F.col("tax"))
                           .otherwise(F.col("price_excl_tax")),
        "price": F.when(list_violation(tolerance), F.col("price_incl_tax"))
                  .otherwise(F.col("price")),
    })


def apply_codes_and_defaults(df: DataFrame) -> DataFrame:
    """Rating words to numbers, stock text to a flag, and the three defaults."""
    return df.withColumns({
        "rating": rating_number("rating"),
        "availability": in_stock("availability"),
        "category": F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)),
        "product_type": F.coalesce(F.col("product_type"), F.lit(DEFAULT_PRODUCT_TYPE)),
        "available_quantity": coerce_quantity("available_quantity"),
    })


def fill_defaults(df: DataFrame) -> DataFrame:
    """Only the defaults: missing category, product type and quantity."""
    return df.withColumns({
        "category": F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)),
        "product_type": F.coalesce(F.col("product_type"), F.lit(DEFAULT_PRODUCT_TYPE)),
        "available_quantity": F.coalesce(F.col("available_quantity"), F.lit(0)),
    })


def imputed_records(records: DataFrame, usd_rate: float = USD_TO_GBP,
                    group: tuple[str, ...] = (), null_group: str = "keep",
                    materialize: bool = False) -> DataFrame:
    """Steps 1-4: deduplicated, converted, titled rows with category means filled in.

    ``group`` adds keys (such as ``crawl_id``) that split the input into independent
    batches: dedup and means then never look across batches. ``null_group="erase"``
    blanks all four prices of rows without a category (their group takes no part in
    the per-category fill), matching loads made that way; the default keeps them.
    ``materialize`` writes the titled rows once, so that the means and the rows they fill
    don't each deduplicate the input.
    """
    deduped = dedup_records(records, extra_group=group).drop("copies")
    titled = drop_untitled(normalize_prices(deduped, usd_rate=usd_rate))
    if materialize:
        titled = cut_lineage(titled)
    imputed = impute_category_means(titled, group=(*group, "category"))
    if null_group == "erase":
        imputed = imputed.withColumns({
            c: F.when(F.col("category").isNotNull(), F.col(c)) for c in MONEY_COLUMNS})
    elif null_group != "keep":
        raise ValueError("null_group must be 'keep' or 'erase'")
    return imputed


def clean_records(records: DataFrame, usd_rate: float = USD_TO_GBP,
                  tolerance: float = PRICE_TOLERANCE, group: tuple[str, ...] = (),
                  with_flags: bool = False, null_group: str = "keep",
                  materialize: bool = False) -> DataFrame:
    """The whole cleaning job: scraped records to clean records (steps 1-6)."""
    imputed = imputed_records(records, usd_rate, group, null_group, materialize)
    coded = apply_codes_and_defaults(imputed)
    if with_flags:
        coded = flag_price_violations(coded, tolerance)
    repaired = repair_prices(coded, tolerance)
    columns = [*group, *CLEAN_RECORD.fieldNames()]
    if with_flags:
        columns += ["net_violation", "list_violation"]
    return repaired.select(*columns)


def cleaning_counts(records: DataFrame, usd_rate: float = USD_TO_GBP,
                    tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """One row: input rows, rows after dedup, clean rows and the two repair counts.

    The input is read and deduplicated once; only what the counts need is written."""
    deduped = cut_lineage(normalize_prices(dedup_records(records), usd_rate=usd_rate).select(
        F.col("title").isNotNull().alias("titled"), "category", *MONEY_COLUMNS, "copies"))
    after = impute_category_means(deduped.filter("titled")).agg(F.struct(
        F.count(F.lit(1)).alias("rows_clean"),
        F.count_if(net_violation(tolerance)).alias("net_repairs"),
        F.count_if(list_violation(tolerance)).alias("list_repairs")).alias("after"))
    return deduped.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_in"),
                       F.count(F.lit(1)).alias("rows_deduped")).select(
        "rows_in", "rows_deduped", after.scalar().alias("after")).select(
        "rows_in", "rows_deduped", "after.*")


def round_for_storage(df: DataFrame, columns: tuple[str, ...] = MONEY_COLUMNS) -> DataFrame:
    """Money doubles to ``decimal(10,2)``; ``too_large`` marks rows with a value that
    does not fit (those values become NULL)."""
    flag = None
    for c in columns:
        cond = too_large_for_storage(c)
        flag = cond if flag is None else flag | cond
    return df.withColumn("too_large", flag).withColumns(
        {c: to_stored_money(c) for c in columns})
