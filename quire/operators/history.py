"""Book histories across load batches: latest state and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ("title", "upc", "id", "price", "rating", "availability", "category",
                    "book_url", "book_thumbnail_url", "product_description", "product_type",
                    "price_excl_tax", "price_incl_tax", "tax", "available_quantity",
                    "no_of_reviews", "created_at")


def latest_rows(staging: DataFrame) -> DataFrame:
    """Per book (title, non-null upc): the row with the latest load time (then the largest
    id) and ``loads``, the number of distinct load times carrying the book.

    First one row per (book, load) is kept, then one per book; both steps are hash
    aggregates whose partial step runs before the shuffle.
    """
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("title", "upc")]
    per_load = (staging.filter(F.col("upc").isNotNull())
                .groupBy("title", "upc", "created_at")
                .agg(F.max_by(F.struct(*rest), F.col("id")).alias("__row")))
    per_book = per_load.groupBy("title", "upc").agg(
        F.max_by(F.col("__row"), F.col("created_at")).alias("__row"),
        F.count(F.lit(1)).alias("loads"))
    return per_book.select("title", "upc", *[F.col(f"__row.{c}").alias(c) for c in rest],
                           "loads")


def snapshot_changes(staging: DataFrame) -> DataFrame:
    """Snapshot rows for ``staging`` rows (typically those of new loads): per book the
    latest row and ``load_times``, the set of load times carrying it."""
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("title", "upc")]
    return (staging.filter(F.col("upc").isNotNull()).groupBy("title", "upc")
            .agg(F.max_by(F.struct(*rest), F.struct("created_at", "id")).alias("__row"),
                 F.array_sort(F.collect_set("created_at")).alias("load_times"))
            .select("title", "upc", *[F.col(f"__row.{c}").alias(c) for c in rest],
                    "load_times"))


def merge_snapshot(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``current`` (both from ``snapshot_changes``): a book's row
    is replaced only by a later one (load time, then id), so backfilled rows with an old
    load time never win; load-time sets are unioned. Books without changes stay as is."""
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("title", "upc")]
    a = current.select("title", "upc", F.struct(*rest).alias("__old"),
                       F.col("load_times").alias("__old_t"))
    b = changes.select("title", "upc", F.struct(*rest).alias("__new"),
                       F.col("load_times").alias("__new_t"))
    merged = a.join(b, ["title", "upc"], "full_outer")
    newer = F.col("__old").isNull() | (
        F.col("__new").isNotNull()
        & (F.struct(F.col("__new.created_at"), F.col("__new.id"))
           > F.struct(F.col("__old.created_at"), F.col("__old.id"))))
    row = F.when(newer, F.col("__new")).otherwise(F.col("__old"))
    times = F.array_sort(F.array_union(F.coalesce("__old_t", F.array()),
                                       F.coalesce("__new_t", F.array())))
    return merged.select("title", "upc", *[row[c].alias(c) for c in rest],
                         times.alias("load_times"))


def price_changes(staging: DataFrame) -> DataFrame:
    """Per book, each load whose gross price differs from the previous load's (a NULL
    against a value is a change). A book's row in a load is its smallest id."""
    per_load = (staging.filter(F.col("upc").isNotNull())
                .groupBy("title", "upc", "created_at")
                .agg(F.min_by("price_incl_tax", "id").alias("new_price")))
    w = Window.partitionBy("title", "upc").orderBy("created_at")
    lagged = per_load.select("title", "upc", "created_at",
                             F.lag("created_at").over(w).alias("previous_at"),
                             F.lag("new_price").over(w).alias("old_price"), "new_price")
    changed = lagged.filter(F.col("previous_at").isNotNull()
                            & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    return changed.select("title", "upc", "created_at", "previous_at", "old_price", "new_price",
                          (F.col("new_price") - F.col("old_price")).alias("change"))


def availability_changes(staging: DataFrame) -> DataFrame:
    """Per book, each load whose in-stock flag differs from that of the previous load carrying
    the book, with the quantities of both. A book's row in a load is its smallest id; a null
    availability counts as not in stock."""
    row = F.struct(F.coalesce("availability", F.lit(False)).alias("in_stock"),
                   F.col("available_quantity").alias("quantity"))
    per_load = (staging.filter(F.col("upc").isNotNull()).groupBy("title", "upc", "created_at")
                .agg(F.min_by(row, F.col("id")).alias("now")))
    w = Window.partitionBy("title", "upc").orderBy("created_at")
    lagged = per_load.withColumns({"previous_at": F.lag("created_at").over(w),
                                   "before": F.lag("now").over(w)})
    return (lagged.filter(F.col("before.in_stock") != F.col("now.in_stock"))
            .select("title", "upc", "created_at", "previous_at", "now.in_stock",
                    F.col("before.quantity").alias("old_quantity"),
                    F.col("now.quantity").alias("new_quantity")))


DETAIL_VALUES = ("product_description", "book_url", "book_thumbnail_url", "no_of_reviews")


def details_by_load(staging: DataFrame) -> DataFrame:
    """Per book and load the descriptive values of the row with the smallest id."""
    return (staging.filter(F.col("upc").isNotNull()).groupBy("title", "upc", "created_at")
            .agg(F.min_by(F.struct(*DETAIL_VALUES), F.col("id")).alias("details")))


def details_versions(by_load: DataFrame) -> DataFrame:
    """Number the versions of each book from ``details_by_load`` rows: a version starts at the
    first load and wherever a value differs from the book's load before. ``load_times`` holds
    the loads a version covers, ``valid_to`` is the start of the next version."""
    book = Window.partitionBy("title", "upc")
    in_time = book.orderBy("created_at")
    starts = ~F.lag("details").over(in_time).eqNullSafe(F.col("details"))
    versions = (by_load.withColumn("starts", starts.cast("int"))
                .withColumn("version", F.sum("starts").over(in_time).cast("int"))
                .groupBy("title", "upc", "version")
                .agg(F.min_by("details", "created_at").alias("details"),
                     F.array_sort(F.collect_list("created_at")).alias("load_times"))
                .withColumn("valid_from", F.col("load_times")[0]))
    return versions.select(
        "title", "upc", "version", "details.*", "valid_from",
        F.lead("valid_from").over(book.orderBy("version")).alias("valid_to"), "load_times")


def update_details_versions(versions: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bring versions up to date with staged rows of larger ids than those they were made of.

    Only books among the new rows are numbered anew, from the loads that their versions list,
    so a late load splits or extends versions as if it had come in time.
    """
    book, load = ["title", "upc"], ["title", "upc", "created_at"]
    new = details_by_load(new_rows)
    books = new.select(*book).distinct()
    known = versions.join(books, book, "left_semi").select(
        *book, F.explode("load_times").alias("created_at"), F.struct(*DETAIL_VALUES).alias("details"))
    added = new.join(known.select(*load), load, "left_anti")
    return (versions.join(books, book, "left_anti")
            .unionByName(details_versions(known.unionByName(added))))
