"""Bring the star schema up to date with staging, batch by batch, without losing or repeating one.

All pending batches are planned in one distributed pass that gives the rows and ids of loading
them one after the other. The rows are written to a plan first and appended under the store's
load ledger, which also records the batches; a stopped run is finished by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.plans.resume import (PUBLISH_ORDER, STATUS, Ledger, check_plan, finish_interrupted, plan_star_loads,
                                plan_status, publish_plan)
from quire.schemas import LOOKUPS
from quire.session import cut_lineage
from quire.sources import store

COUNTS = ("staged_rows", "new_members", "details_rows", "fact_rows")


def plan_batches(pending: DataFrame, current: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows every table gains when the staged rows ``pending`` are loaded, oldest batch first,
    and a ``status`` frame with the counts of each batch. A batch shares one ``created_at``."""
    order = pending.groupBy("created_at").agg(F.count(F.lit(1)).alias("staged_rows")).withColumn(
        "load_rank", F.row_number().over(Window.orderBy("created_at")).cast("long"))  # one row a batch
    order = cut_lineage(order)
    staged = pending.join(order.select("created_at", "load_rank"), "created_at").withColumn(
        "load_ts", F.col("created_at"))
    plan = plan_star_loads(staged, current)
    members = reduce(DataFrame.unionByName, [plan[t].select(F.col("first_rank").alias("load_rank"))
                                             for t in LOOKUPS])
    counted = order
    for name, rows in (("new_members", members), ("details_rows", plan["books_details"]),
                       ("fact_rows", plan["books_fact"])):
        counted = counted.join(rows.groupBy(F.col("load_rank").cast("long").alias("load_rank")).agg(
            F.count(F.lit(1)).alias(name)), "load_rank", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS]
    plan[STATUS] = counted.select(
        F.lit(None).cast("long").alias("crawl_id"), F.lit("loaded").alias("status"),
        F.col("created_at").alias("load_ts"), *counts,
        F.col("staged_rows").alias("staged"), F.coalesce("fact_rows", F.lit(0)).alias("facts"))
    return plan


def load_pending_batches(spark: SparkSession, root: str, stop_after: int | None = None) -> DataFrame:
    """Load all staging batches that the ledger doesn't record yet, oldest first.

    Returns one row per batch recorded so far: ``batch_ts``, ``staged_rows``, ``new_members``,
    ``details_rows`` and ``fact_rows``. Batches that crawl loads and single builds brought into the
    warehouse count as loaded, but are not listed.
    ``stop_after`` stops after that many table appends (to exercise a restart).
    """
    store.create_warehouse(spark, root)
    ledger = Ledger(spark, root)
    finish_interrupted(spark, root, ledger, stop_after)
    loaded = ledger.read().filter(F.col("status") == "loaded")
    staged = store.read_store_table(spark, root, "raw_books")
    pending = staged.join(loaded.select(F.col("load_ts").alias("created_at")), "created_at", "left_anti")
    if not pending.isEmpty():
        current = {t: store.read_store_table(spark, root, t) for t in PUBLISH_ORDER}
        plan = plan_batches(pending, current)
        check_plan(plan, current)
        publish_plan(spark, root, ledger, plan, stop_after)
    listed = ledger.read().filter(F.col("entry") == "batch")
    runs = [row.run_id for row in listed.select("run_id").distinct().collect()]
    columns = [F.col("load_ts").alias("batch_ts"), *COUNTS]
    if not runs:
        return store.read_store_table(spark, root, "raw_books").limit(0).select(
            F.col("created_at").alias("batch_ts"), *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    return reduce(DataFrame.unionByName, [plan_status(spark, root, run).select(*columns) for run in runs])
