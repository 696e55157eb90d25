"""Star-schema operators: lookup members, details rows, fact rows and their keys.

Lookups are tiny (one row per distinct value), so Spark broadcasts them when joining
(it checks their measured size first, and sort-merges beyond it). ``books_details``
grows with the data and is always joined by a shuffled equi-join on (title, upc).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import availability_label
from quire.operators.keys import assign_dense_ids, max_id
from quire.operators.profile import union_all
from quire.session import cut_lineage

# dimension name -> (lookup table, value column, staging expression, value type)
DIMENSIONS = {
    "category": ("category_info", "category_name", lambda: F.col("category"), "string"),
    "product_type": ("product_type", "product_type_name", lambda: F.col("product_type"),
                     "string"),
    "rating": ("rating_info", "rating_value", lambda: F.col("rating"), "int"),
    "availability": ("availability_info", "availability_status",
                     lambda: availability_label("availability"), "string"),
}

DETAIL_COLUMNS = ("title", "upc", "product_description", "book_url", "book_thumbnail_url",
                  "no_of_reviews")
FACT_MEASURES = ("price", "price_excl_tax", "price_incl_tax", "tax", "available_quantity")


def _member_rows(staging: DataFrame, *columns: Column) -> DataFrame:
    """(dimension, member, number) of each staged row's four lookup values, from one scan; members
    as text, and whole numbers also as ``number``."""
    members = F.array(*[
        F.struct(F.lit(name).alias("dimension"), expr().cast("string").alias("member"),
                 (expr().cast("long") if kind == "int" else F.lit(None).cast("long")).alias("number"))
        for name, (_, _, expr, kind) in DIMENSIONS.items()])
    return staging.select(*columns, F.inline(members)).filter(F.col("member").isNotNull())


def dimension_members(staging: DataFrame) -> DataFrame:
    """(dimension, member, rows): candidate lookup members, members as text."""
    return _member_rows(staging).groupBy("dimension", "member").agg(F.count(F.lit(1)).alias("rows"))


def new_members(staging: DataFrame, lookup: DataFrame, dimension: str) -> DataFrame:
    """Values of ``dimension`` in staging missing from ``lookup``, with the ids an
    insert-if-absent assigns: after the lookup's max id, in ascending value order."""
    _, column, expr, _ = DIMENSIONS[dimension]
    values = staging.select(expr().alias(column)).filter(F.col(column).isNotNull()).distinct()
    absent = values.join(lookup.select(column), column, "left_anti")
    return assign_dense_ids(absent, [column], max_id(lookup)).select("id", column)


def new_members_by_dimension(staging: DataFrame, lookups: dict[str, DataFrame],
                             rank: str | None = None) -> dict[str, DataFrame]:
    """``new_members`` for all four lookups in one scan and one id pass; per lookup table, the
    rows (id, value) to append.

    With ``rank`` (a staging column such as a load's position) a value takes its id in the first
    rank where it appears, returned as ``first_rank``; values of one rank are in ascending order.
    """
    first = F.min(F.col(rank).cast("long") if rank else F.lit(0).cast("long")).alias("first_rank")
    found = _member_rows(staging, *([F.col(rank)] if rank else [])).groupBy(
        "dimension", "member", "number").agg(first)
    have = union_all([lookups[table].select(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("member"))
                      for name, (table, column, _, _) in DIMENSIONS.items()])
    tops = union_all([lookups[table].agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).withColumn(
        "dimension", F.lit(name)) for name, (table, _, _, _) in DIMENSIONS.items()])
    absent = found.join(have, ["dimension", "member"], "left_anti")
    ranked = assign_dense_ids(absent, ["dimension", "first_rank", "number", "member"], 0, "place")
    firsts = ranked.groupBy("dimension").agg(F.min("place").alias("first_place"))
    ided = cut_lineage(ranked.join(firsts, "dimension").join(tops, "dimension").withColumn(
        "id", (F.col("top") + F.col("place") - F.col("first_place") + 1).cast("long")))
    return {table: ided.filter(F.col("dimension") == name).select(
        "id", F.col("member").cast(kind).alias(column), *(["first_rank"] if rank else []))
        for name, (table, column, _, kind) in DIMENSIONS.items()}


def all_new_members(staging: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """(dimension, member, id) for every dimension."""
    frames = []
    for name, (table, column, _, _) in DIMENSIONS.items():
        frames.append(new_members(staging, lookups[table], name).select(
            F.lit(name).alias("dimension"), F.col(column).cast("string").alias("member"), "id"))
    return union_all(frames)


def wall_clock(value) -> Column:
    """A load time (datetime or ISO text) as a literal that no time zone shifts."""
    return F.lit(value if isinstance(value, str) else value.isoformat(sep=" ")).cast("timestamp_ntz")


def batch_rows(staging: DataFrame, batch_ts=None) -> DataFrame:
    """Staging rows of one load: ``batch_ts`` or, by default, the latest load time."""
    if batch_ts is None:
        batch_ts = staging.agg(F.max("created_at")).first()[0]
    # A literal load time reaches the Parquet scan, which skips files of other loads.
    return staging.filter(F.col("created_at") == wall_clock(batch_ts))


def details_rows(batch: DataFrame, details: DataFrame) -> DataFrame:
    """One details row per staged row, ids continuing in staging id order."""
    rows = batch.select(F.col("id").alias("staging_id"), *DETAIL_COLUMNS)
    return assign_dense_ids(rows, ["staging_id"], max_id(details)).select(
        "id", "staging_id", *DETAIL_COLUMNS)


def lookup_keys(staging: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Staging rows with ``category_id``, ``rating_id``, ``availability_id`` and
    ``product_type_id`` resolved by exact value (NULL when absent)."""
    out = staging
    for name, (table, column, expr, _) in DIMENSIONS.items():
        key = f"__{name}_value"
        dim = lookups[table].select(F.col("id").alias(f"{name}_id"), F.col(column).alias(key))
        out = out.withColumn(key, expr()).join(dim, key, "left").drop(key)
    return out


def fact_rows(batch: DataFrame, details: DataFrame, lookups: dict[str, DataFrame],
              load_ts: Column) -> DataFrame:
    """Fact rows for staged rows: one per details row with equal title and non-null upc
    (none: one row with NULL ``books_details_id``), keys by value, ``created_at`` =
    ``load_ts``. Ids are assigned by the caller."""
    detail_keys = details.select(F.col("id").alias("books_details_id"),
                                 F.col("title").alias("__d_title"), F.col("upc").alias("__d_upc"))
    joined = batch.join(detail_keys, (F.col("title") == F.col("__d_title"))
                        & (F.col("upc") == F.col("__d_upc")), "left")
    keyed = lookup_keys(joined, lookups)
    return keyed.select(
        F.col("id").alias("staging_id"), "books_details_id", *FACT_MEASURES,
        "category_id", "rating_id", "availability_id", "product_type_id",
        load_ts.cast("timestamp_ntz").alias("created_at"))


def key_fanout(staging: DataFrame, details: DataFrame) -> DataFrame:
    """Per (title, upc) with non-null upc: staged rows m, existing details d and the
    m * (d + m) facts a build that first adds one details row per staged row makes."""
    staged = (staging.filter(F.col("upc").isNotNull()).groupBy("title", "upc")
              .agg(F.count(F.lit(1)).alias("staged_rows")))
    existing = (details.filter(F.col("upc").isNotNull()).groupBy("title", "upc")
                .agg(F.count(F.lit(1)).alias("existing_details")))
    out = staged.join(existing, ["title", "upc"], "left").withColumn(
        "existing_details", F.coalesce("existing_details", F.lit(0)))
    return out.withColumn("facts", F.col("staged_rows")
                          * (F.col("existing_details") + F.col("staged_rows")))


def facts_with_names(fact: DataFrame, lookups: dict[str, DataFrame],
                     which: tuple[str, ...]) -> DataFrame:
    """Fact rows with lookup values by id (NULL for a null or dangling key)."""
    names = {"category": ("category_info", "category_id", "category_name"),
             "rating": ("rating_info", "rating_id", "rating_value"),
             "availability": ("availability_info", "availability_id", "availability_status"),
             "product_type": ("product_type", "product_type_id", "product_type_name")}
    out = fact
    for name in which:
        table, key, column = names[name]
        dim = lookups[table].select(F.col("id").alias(key), column)
        out = out.join(dim, key, "left")
    return out
