"""Jobs that write: table creation, staging loads, warehouse builds, crawl ETL runs.

Each takes the folder of source tables and/or the root folder of the warehouse store;
the store's tables are Parquet folders named after the tables.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.cleaning import clean_records
from quire.operators import books, star
from quire.operators import warehouse as wh
from quire.operators.history import (details_by_load, details_versions, merge_snapshot,
                                     snapshot_changes, update_details_versions)
from quire.plans import batches, etl
from quire.plans import extract as extraction
from quire.schemas import LOOKUPS
from quire.session import cut_lineage
from quire.sources import store
from quire.sources.jdbc import Database, export_tables
from quire.sources.tables import read_table
from quire.sources.versions import VersionedTable

log = logging.getLogger("quire.jobs")


def create_tables_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Create the staging table and the six warehouse tables where absent."""
    return etl.create_tables(spark, root)


def load_staging(spark: SparkSession, tables_dir: str, root: str, load_ts=None) -> DataFrame:
    """Clean ``scraped_books`` of ``tables_dir`` and append it to the store's staging."""
    cleaned = clean_records(read_table(spark, tables_dir, "scraped_books"), materialize=True)
    return etl.load_staging(spark, root, cleaned, load_ts)


def build_star_schema(spark: SparkSession, root: str, batch_ts=None, load_ts=None) -> DataFrame:
    """Load one staging batch (default: the latest) into the star schema."""
    return etl.build_star_schema(spark, root, batch_ts=batch_ts, load_ts=load_ts)


def append_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """Append the staged values that the lookup tables lack; returns the new members."""
    etl.finish_open_loads(spark, root)
    lookups = {t: store.read_store_table(spark, root, t) for t in LOOKUPS}
    staged = store.read_store_table(spark, root, "raw_books")
    new = cut_lineage(wh.all_new_members(staged, lookups))
    for dimension, (table, column, _, _) in wh.DIMENSIONS.items():
        store.append(new.filter(F.col("dimension") == dimension).select(
            "id", F.col("member").alias(column)), root, table)
    return new


def append_details(spark: SparkSession, root: str, batch_ts=None) -> DataFrame:
    """Append a details row for each row of a staging batch (default: the latest); returns
    the appended rows with their staging ids."""
    etl.finish_open_loads(spark, root)
    batch = wh.batch_rows(store.read_store_table(spark, root, "raw_books"), batch_ts)
    new = cut_lineage(wh.details_rows(batch, store.read_store_table(spark, root, "books_details")))
    store.append(new, root, "books_details")
    return new


def export_to_database(spark: SparkSession, root: str, database: Database) -> DataFrame:
    """Append what the database lacks of staging and the warehouse tables; one row per table
    with the rows appended and held."""
    return export_tables(spark, root, database)


def rebuild_star_schema_all_scope(spark: SparkSession, root: str, load_ts=None) -> DataFrame:
    """Two consecutive all-of-staging builds and the table sizes after each."""
    return etl.rebuild_all_scope(spark, root, 2, load_ts)


def run_catalog_etl(spark: SparkSession, tables_dir: str, root: str, crawl_id: int,
                    load_ts, stop_after: int | None = None) -> DataFrame:
    """Extract, clean, stage and load one crawl; one row per stage with its count."""
    pages = read_table(spark, tables_dir, "catalog_pages").filter(F.col("crawl_id") == crawl_id)
    records = extraction.extract(pages).records
    load = etl.run_crawl(spark, root, records, load_ts, crawl_id, stop_after)
    for stage, n in load.as_rows():
        log.info("crawl %s %s: %d", crawl_id, stage, n)
    return etl.stage_counts(spark, load)


def upsert_book_snapshot(spark: SparkSession, root: str, snapshot_root: str) -> DataFrame:
    """Keep the current-state table of books up to date with the staged loads.

    The snapshot lives in versions under ``snapshot_root``; each records the largest
    staging id merged. A run merges only rows with larger ids (new loads, backfills
    included), replacing only the books they carry, and publishes the next version.
    Returns the snapshot: one row per book with ``loads``.
    """
    snapshots = VersionedTable(spark, snapshot_root)
    staged = store.read_store_table(spark, root, "raw_books")
    current, merged_upto = snapshots.current()
    new = staged if merged_upto is None else staged.filter(F.col("id") > F.lit(merged_upto))
    changes = snapshot_changes(new)
    result = changes if current is None else merge_snapshot(current, changes)
    upto = staged.agg(F.max("id")).first()[0]
    published = snapshots.publish(result, upto)
    return published.withColumn("loads", F.size("load_times").cast("long")).drop("load_times")


def resume_crawl_loads(spark: SparkSession, tables_dir: str, root: str,
                       stop_after: int | None = None) -> DataFrame:
    """Load every crawl of ``catalog_pages`` in order, one batch per crawl, resuming an
    interrupted run; one row per crawl with its status and counts."""
    from quire.plans.resume import resume_crawl_loads as resume

    return resume(spark, read_table(spark, tables_dir, "catalog_pages"), root, stop_after)


def keep_details_history(spark: SparkSession, root: str, history_root: str) -> DataFrame:
    """Bring the versioned details table under ``history_root`` up to date with staging.

    Each published state records the largest staging id it covers; a run reads only rows with
    larger ids and numbers the versions of their books anew, so late loads correct versions
    written before. Returns one row per version of a book.
    """
    history = VersionedTable(spark, history_root)
    staged = store.read_store_table(spark, root, "raw_books")
    versions, covered = history.current()
    if covered is None:
        result = details_versions(details_by_load(staged))
    else:
        result = update_details_versions(versions, staged.filter(F.col("id") > F.lit(covered)))
    published = history.publish(result, staged.agg(F.max("id")).first()[0])
    return published.withColumn("loads", F.size("load_times").cast("long")).drop("load_times")


def compact_warehouse(spark: SparkSession, root: str, repaired_root: str) -> DataFrame:
    """Merge repeated details rows of a book and variants of a category name.

    Writes ``books_details`` and ``category_info`` without the merged rows, and ``books_fact``
    pointing at the kept ones without facts that thereby repeat, as new tables under
    ``repaired_root``; the store itself stays as it is. Returns the repaired facts.
    """
    etl.finish_open_loads(spark, root)
    fact, details, categories = (store.read_store_table(spark, root, t)
                                 for t in ("books_fact", "books_details", "category_info"))
    books = cut_lineage(star.details_merge(details))
    names = cut_lineage(star.category_merge(categories))
    for table, rows in (("books_details", star.kept_rows(details, books)),
                        ("category_info", star.kept_rows(categories, names)),
                        ("books_fact", star.repointed_facts(fact, books, names))):
        store.write_table(rows, store.store_path(repaired_root, table), "errorifexists")
    return store.read_store_table(spark, repaired_root, "books_fact")


def backfill_staging_gaps(spark: SparkSession, root: str, repaired_root: str) -> DataFrame:
    """Fill gaps of staged books from their other loads.

    Writes the whole repaired staging table under ``repaired_root``; the store stays as it is.
    Returns every row's id, its five descriptive columns and how many of them were filled.
    """
    filled = cut_lineage(books.fill_gaps(store.read_store_table(spark, root, "raw_books")))
    store.write_table(filled.drop("filled"), store.store_path(repaired_root, "raw_books"), "errorifexists")
    return filled.select("id", *books.GAP_COLUMNS, "filled")


def undo_load(spark: SparkSession, root: str, repaired_root: str, batch_ts=None, load_ts=None) -> DataFrame:
    """Take one load out of staging and the star schema.

    ``batch_ts`` is the load time of its staged rows, ``load_ts`` that of its facts; by default
    the latest of each. Writes ``raw_books``, ``books_fact`` and ``books_details`` without the
    load's rows as new tables under ``repaired_root``; the store and the lookups stay as they
    are. Returns the rows taken out, as table_name and id.
    """
    etl.finish_open_loads(spark, root)
    tables = {t: store.read_store_table(spark, root, t) for t in ("raw_books", "books_details", "books_fact")}
    times = [wh.wall_clock(given) if given else F.lit(tables[t].agg(F.max("created_at")).first()[0])
             for given, t in ((batch_ts, "raw_books"), (load_ts, "books_fact"))]
    taken = {t: cut_lineage(ids) for t, ids in books.rows_of_load(**{
        "staging": tables["raw_books"], "details": tables["books_details"], "fact": tables["books_fact"],
        "batch_ts": times[0].cast("timestamp_ntz"), "load_ts": times[1].cast("timestamp_ntz")}).items()}
    for t, rows in tables.items():
        store.write_table(rows.join(taken[t], "id", "left_anti").select(*rows.columns),
                          store.store_path(repaired_root, t), "errorifexists")
    return reduce(DataFrame.unionByName, [ids.select(F.lit(t).alias("table_name"), "id")
                                          for t, ids in taken.items()])


def load_pending_batches(spark: SparkSession, root: str, stop_after: int | None = None) -> DataFrame:
    """Load every staging batch that the store's ledger doesn't name yet into the star schema."""
    return batches.load_pending_batches(spark, root, stop_after)
