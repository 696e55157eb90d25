"""Books across staging loads and sites: one identity each, filled gaps, offers and stock."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import WHITESPACE_CLASS, strip_text, url_host
from quire.operators.components import connected_components

#: Descriptive columns that other loads of a book can fill.
GAP_COLUMNS = ("upc", "category", "product_type", "product_description", "book_thumbnail_url")
#: Category that cleaning gives to books without one.
NO_CATEGORY = "Others"


def book_identities(staging: DataFrame) -> DataFrame:
    """(id, book_id) for every staged row; ``book_id`` is the smallest id among the rows that
    equal UPCs or equal page URLs link to it, directly or over other rows.

    Null and blank values link nothing. Rows are first reduced to the smallest id that holds each
    value, so a value shared by very many rows costs one link, and the rest is the components of
    a graph over those ids.
    """
    rows = staging.select("id", *[F.when(strip_text(c) != "", F.col(c)).alias(c)
                                  for c in ("upc", "book_url")])
    keys = (rows.select("id", F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value"))
                                                  for c in ("upc", "book_url")])).alias("key"))
            .select("id", "key.kind", "key.value").filter(F.col("value").isNotNull()))
    smallest = keys.groupBy("kind", "value").agg(F.min("id").alias("holder"))
    held = keys.join(smallest, ["kind", "value"]).groupBy("id").agg(
        F.min("holder").alias("holder"), F.max("holder").alias("other"))
    links = held.select(F.col("holder").alias("a"), F.col("other").alias("b")).distinct()
    groups = connected_components(links).withColumnsRenamed({"node": "holder", "component": "group"})
    known = held.join(groups, "holder", "left").select("id", F.coalesce("group", "holder").alias("found"))
    return rows.select("id").join(known, "id", "left").select(
        "id", F.coalesce("found", "id").alias("book_id"))


def fill_gaps(staging: DataFrame) -> DataFrame:
    """Staged rows with ``GAP_COLUMNS`` filled from the book's nearest earlier load that has a
    value, else from its nearest later one, and ``filled``, how many columns were.

    A book is an equal title and page URL. ``NO_CATEGORY`` counts as a gap and stays where no
    load knows better. Rows without a page URL belong to no book and keep their gaps; they are
    set apart first, so they don't meet in one task.
    """
    book = Window.partitionBy("title", "book_url").orderBy("created_at", "id")
    known = {c: F.when(F.col(c) != NO_CATEGORY, F.col(c)) if c == "category" else F.col(c)
             for c in GAP_COLUMNS}
    # All columns are looked up before any is replaced.
    values = {f"_{c}": F.coalesce(
        value, F.last(value, ignorenulls=True).over(book.rowsBetween(Window.unboundedPreceding, -1)),
        F.first(value, ignorenulls=True).over(book.rowsBetween(1, Window.unboundedFollowing)), F.col(c))
        for c, value in known.items()}
    placed = staging.filter(F.col("book_url").isNotNull()).withColumns(values)
    changed = sum((F.when(F.col(c).eqNullSafe(F.col(f"_{c}")), 0).otherwise(1) for c in GAP_COLUMNS), F.lit(0))
    filled = placed.withColumn("filled", changed).select(
        *[F.col(f"_{c}").alias(c) if c in GAP_COLUMNS else F.col(c) for c in staging.columns], "filled")
    return filled.unionByName(
        staging.filter(F.col("book_url").isNull()).withColumn("filled", F.lit(0)))


def title_key(title: Column | str) -> Column:
    """A title in small letters and composed form, with single blanks and none at the ends."""
    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    folded = strip_text(F.regexp_replace(F.lower(title), f"{WHITESPACE_CLASS}+", " "))
    # ASCII texts are composed already, so only the others are sent to Python.
    return F.coalesce(composed(F.when(folded.rlike(r"[^\x00-\x7F]"), folded)), folded)


def site_offers(staging: DataFrame) -> DataFrame:
    """Each site's latest price of a title and product type, beside the cheapest site's.

    Rows without a gross price, a site or a title are left out; a null product type is ``Books``.
    An offer is the row of the latest load, of those the one with the largest id.
    """
    offer = F.struct("title", F.col("price_incl_tax").alias("price"))
    offers = (staging.select(
        title_key("title").alias("title_key"), F.coalesce("product_type", F.lit("Books")).alias("product_type"),
        url_host("book_url").alias("site"), "title", "price_incl_tax", "created_at", "id")
        .filter(F.col("price_incl_tax").isNotNull() & (F.col("site") != "") & (F.col("title_key") != ""))
        .groupBy("title_key", "product_type", "site")
        .agg(F.max_by(offer, F.struct("created_at", "id")).alias("offer"))
        .select("title_key", "product_type", "site", "offer.*"))
    same = Window.partitionBy("title_key", "product_type")  # one row a site
    lowest = F.min("price").over(same)
    return offers.select("*", F.count(F.lit(1)).over(same).alias("sites"), lowest.alias("lowest_price"),
                         (F.col("price") - lowest).cast("decimal(11,2)").alias("above_lowest"))


def stock_by_load(staging: DataFrame) -> DataFrame:
    """Books, units and worth of the stock of each category after every load.

    A book's staged row stands from its load until the book's next one. So a row adds to its
    category in its load and takes away in that next one. Summed up per category and load, these
    changes are a small table, over which the totals run.
    """
    loads = staging.select("created_at").distinct().withColumn(
        "load", F.row_number().over(Window.orderBy("created_at")))  # one row a load
    quantity = F.coalesce("available_quantity", F.lit(0)).cast("long")
    worth = F.coalesce(quantity * F.col("price_incl_tax"), F.lit(0)).cast("decimal(38,2)")
    state = F.struct(F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"),
                     quantity.alias("units"), worth.alias("stock_value"))
    rows = (staging.filter(F.col("upc").isNotNull()).groupBy("title", "upc", "created_at")
            .agg(F.min_by(state, "id").alias("state")).join(loads, "created_at"))
    following = F.lead("load").over(Window.partitionBy("title", "upc").orderBy("load"))
    sides = F.array(F.struct(F.col("load"), F.lit(1).alias("sign")),
                    F.struct(F.col("following").alias("load"), F.lit(-1).alias("sign")))
    changes = (rows.withColumn("following", following).select("state.*", F.inline(sides))
               .filter(F.col("load").isNotNull()).groupBy("category", "load")
               .agg(F.sum("sign").alias("books"), F.sum(F.col("sign") * F.col("units")).alias("units"),
                    F.sum(F.col("sign") * F.col("stock_value")).alias("stock_value")))
    so_far = Window.partitionBy("category").orderBy("load")
    totals = {c: F.sum(c).over(so_far) for c in ("books", "units", "stock_value")}
    until = F.coalesce(F.lead("load").over(so_far), F.lit(loads.count() + 1)) - 1
    standing = (changes.select("category", "load", until.alias("until"),
                               *[total.alias(c) for c, total in totals.items()])
                .filter(F.col("books") > 0)
                .withColumn("load", F.explode(F.sequence("load", "until"))))
    return standing.join(loads, "load").select(
        "created_at", "category", "books", "units", F.col("stock_value").cast("decimal(38,2)").alias("stock_value"))


def rows_of_load(staging: DataFrame, details: DataFrame, fact: DataFrame, batch_ts: Column,
                 load_ts: Column) -> dict[str, DataFrame]:
    """Ids per table that one load brought: staged rows of ``batch_ts``, facts of ``load_ts``,
    details rows that only those facts point at, and details rows of staged books without UPC.

    No fact points at the last kind. They are told by their equal values, as many as were staged,
    the newest first.
    """
    staged = staging.filter(F.col("created_at") == batch_ts)
    facts = fact.filter(F.col("created_at") == load_ts)
    pointed = fact.filter(F.col("books_details_id").isNotNull()).groupBy("books_details_id").agg(
        F.every(F.coalesce(F.col("created_at") == load_ts, F.lit(False))).alias("only_here"))
    own = pointed.filter("only_here").select(F.col("books_details_id").alias("id"))

    values = ["title", "product_description", "book_url", "book_thumbnail_url", "no_of_reviews"]
    counts = (staged.filter(F.col("upc").isNull()).groupBy(*values).agg(F.count(F.lit(1)).alias("staged"))
              .withColumnsRenamed({c: f"_{c}" for c in values}))
    unnamed = details.filter(F.col("upc").isNull()).join(
        pointed, details["id"] == pointed["books_details_id"], "left_anti")
    newest = Window.partitionBy(*values).orderBy(F.desc("id"))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values]
    loose = (unnamed.join(counts, match).withColumn("place", F.row_number().over(newest))
             .filter(F.col("place") <= F.col("staged")).select("id"))
    return {"raw_books": staged.select("id"), "books_fact": facts.select("id"),
            "books_details": details.select("id").join(own, "id", "left_semi").unionByName(loose)}
