"""Audits added beside the core jobs: key conflicts in staging, price drift per category,
retried fetches and reasons for set-aside input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import pages as ops
from quire.session import cut_lineage
from quire.sources.tables import read_table


def upc_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPCs staged under more than one title: each splits one book into several keys."""
    staged = read_table(spark, tables_dir, "raw_books").filter(F.col("upc").isNotNull())
    per_title = staged.groupBy("upc", "title").agg(F.count(F.lit(1)).alias("__n"))
    return (per_title.groupBy("upc")
            .agg(F.count(F.lit(1)).alias("titles"), F.sum("__n").cast("long").alias("rows"))
            .filter(F.col("titles") > 1))


UPC_TITLE_CONFLICTS_SQL = """
SELECT upc, count(DISTINCT title) AS titles, count(*) AS rows FROM raw_books
WHERE upc IS NOT NULL GROUP BY upc HAVING count(DISTINCT title) > 1"""


def category_price_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and load: rows, mean gross price, and its change from the category's
    previous load (NULL for the first)."""
    staged = read_table(spark, tables_dir, "raw_books")
    per_load = staged.groupBy("category", "created_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("price_incl_tax").cast("decimal(12,4)").alias("avg_gross"))
    # One row per (category, load): the window never sees staged rows themselves.
    w = Window.partitionBy("category").orderBy("created_at")
    prev = F.lag("avg_gross").over(w)
    return per_load.select("category", "created_at", "rows", "avg_gross",
                           prev.alias("previous_avg"),
                           (F.col("avg_gross") - prev).cast("decimal(13,4)").alias("change"))


CATEGORY_PRICE_BY_LOAD_SQL = """
WITH p AS (SELECT category, created_at, count(*) AS rows,
                  CAST(avg(price_incl_tax) AS DECIMAL(12,4)) AS avg_gross
           FROM raw_books GROUP BY ALL)
SELECT category, created_at, rows, avg_gross,
       lag(avg_gross) OVER (PARTITION BY category ORDER BY created_at) AS previous_avg,
       CAST(avg_gross - lag(avg_gross) OVER (PARTITION BY category ORDER BY created_at) AS DECIMAL(13,4)) AS change
FROM p"""


def duplicate_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs stored more than once in a crawl: stored rows, distinct fetch times, failed
    fetches, the first and last fetch and their statuses. Identical copies collapse in
    the partial aggregation, so a page stored many times over is never one large group."""
    pages = read_table(spark, tables_dir, "catalog_pages").select(
        "crawl_id", "url", "status", "fetched_at")
    grouped = pages.groupBy("crawl_id", "url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("fetched_at").alias("distinct_fetches"),
        F.count_if(F.col("status") != 200).alias("failed_fetches"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
        F.min_by("status", F.struct("fetched_at", "status")).alias("first_status"),
        F.max_by("status", F.struct("fetched_at", (F.col("status") == 200))).alias("last_status"))
    return grouped.filter(F.col("fetches") > 1)


DUPLICATE_FETCH_REPORT_SQL = """
SELECT crawl_id, url, count(*) AS fetches, count(DISTINCT fetched_at) AS distinct_fetches,
       count_if(coalesce(status <> 200, false)) AS failed_fetches, min(fetched_at) AS first_fetch,
       max(fetched_at) AS last_fetch, arg_min(status, (fetched_at, status)) AS first_status,
       arg_max(status, (fetched_at, status = 200)) AS last_status
FROM catalog_pages GROUP BY crawl_id, url HAVING count(*) > 1"""


def rejected_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl, kind and reason: how many cards and detail pages were set aside."""
    counting = ops.counting_pages(read_table(spark, tables_dir, "catalog_pages"))
    return ops.rejects(counting).groupBy("crawl_id", "kind", "reason").agg(
        F.count(F.lit(1)).alias("rejects"))
