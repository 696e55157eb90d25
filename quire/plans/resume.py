"""Load every crawl, in crawl order, as its own staging batch and warehouse build, and
resume after a stop without losing or repeating a crawl.

All pending crawls are planned in one distributed pass instead of one job chain per
crawl: each crawl is cleaned as its own batch (``group=crawl_id``); a crawl breaking a
staging check is marked failed and left out; ids are dense in crawl order, so staging,
lookup, details and fact ids are exactly those that loading the crawls one after the
other would give. (A lookup value takes its id in the crawl where it first appears; a
staged row matches details rows of earlier crawls and of its own crawl only.)

The planned rows are written to a plan folder first, then each table's rows are
appended. A ledger in the store records the plan, an *intent* (id range) before each
append and *done* after it; a restart publishes what is left of an unfinished plan,
appending the planned rows whose ids are not in the table yet.
Crawls recorded as loaded or failed are never planned again.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import warehouse as wh
from quire.operators.cleaning import clean_records
from quire.operators.constraints import (assert_no_violations, check_foreign_keys,
                                         check_unique_all, staging_rule_violations)
from quire.operators.keys import assign_dense_ids, max_id
from quire.operators.pages import counting_pages, records as page_records
from quire.plans.etl import STAGING_ORDER
from quire.schemas import LOOKUPS, MONEY_COLUMNS, RAW_BOOKS, TABLES
from quire.session import cut_lineage
from quire.sources import store

log = logging.getLogger("quire.resume")

LEDGER = "_load_ledger"
LEDGER_SCHEMA = ("run_id string, entry string, name string, crawl_id bigint, status string, "
                 "load_ts timestamp_ntz, staged bigint, facts bigint, first_id bigint, "
                 "last_id bigint")
PUBLISH_ORDER = ("raw_books", "category_info", "product_type", "rating_info",
                 "availability_info", "books_details", "books_fact")
STATUS = "status"


class Ledger:
    """Append-only record of load runs in the store (one small Parquet table)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, LEDGER)

    def read(self) -> DataFrame:
        if not store.exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def add(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(self.path)

    def add_frame(self, df: DataFrame) -> None:
        df.select(*[F.col(c.split()[0]) for c in LEDGER_SCHEMA.split(", ")]).write.mode(
            "append").parquet(self.path)


def crawl_order(pages: DataFrame) -> DataFrame:
    """One row per crawl: rank by first fetch (then id) and load time = last fetch."""
    crawls = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("__first"),
                                           F.max("fetched_at").alias("load_ts"))
    # The window orders one row per crawl, a table far smaller than any page table.
    rank = F.row_number().over(Window.orderBy("__first", "crawl_id"))
    return crawls.select("crawl_id", rank.alias("crawl_rank"), "load_ts")


def plan_crawls(pages: DataFrame, current: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows every table gains when the crawls of ``pages`` are loaded in order, plus a
    ``status`` frame: one row per crawl with loaded/failed and its counts."""
    order = cut_lineage(crawl_order(pages))
    records = page_records(counting_pages(pages))
    records = cut_lineage(records)
    cleaned = cut_lineage(clean_records(records, group=("crawl_id",), with_flags=True))
    failed = (staging_rule_violations(cleaned, ("crawl_id", "page_no", "card_pos"))
              .select("crawl_id").distinct())
    ok = cleaned.join(failed, "crawl_id", "left_anti").join(order, "crawl_id")
    ranked = assign_dense_ids(ok, ["crawl_rank", *STAGING_ORDER], max_id(current["raw_books"]))
    staged = (ranked.withColumns(
        {c: F.col(c).cast("decimal(10,2)") for c in MONEY_COLUMNS}).withColumn(
        "created_at", F.col("load_ts")))

    plan = {"raw_books": staged.select(*[F.col(f.name).cast(f.dataType) for f in RAW_BOOKS.fields]),
            **plan_star_loads(staged.withColumnRenamed("crawl_rank", "load_rank"), current)}
    facts = plan["books_fact"]
    extracted_n = records.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("extracted"))
    cleaned_n = cleaned.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("cleaned"), F.count_if("net_violation").alias("net_repairs"),
        F.count_if("list_violation").alias("list_repairs"))
    staged_n = staged.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("staged"))
    facts_n = (facts.join(order, F.col("load_rank") == F.col("crawl_rank")).groupBy("crawl_id")
               .agg(F.count(F.lit(1)).alias("facts")))
    plan[STATUS] = (order.join(failed.withColumn("__failed", F.lit(True)), "crawl_id", "left")
                    .join(staged_n, "crawl_id", "left").join(facts_n, "crawl_id", "left")
                    .join(extracted_n, "crawl_id", "left").join(cleaned_n, "crawl_id", "left")
                    .select("crawl_id",
                            F.when(F.col("__failed"), F.lit("failed")).otherwise(F.lit("loaded"))
                            .alias("status"), "load_ts",
                            *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("staged", "facts", "extracted", "cleaned", "net_repairs",
                                        "list_repairs")]))
    return plan


def plan_star_loads(staged: DataFrame, current: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows the lookups, details and facts gain when batches are loaded one after the other.

    ``staged`` has staging rows with ``load_rank``, the order of their batches, and ``load_ts``.
    A lookup value takes its id in the batch where it first appears; a staged row matches details
    rows of earlier batches and its own. Rows carry the rank of the batch that adds them, lookup
    rows as ``first_rank``.
    """
    plan = wh.new_members_by_dimension(staged, current, rank="load_rank")
    lookups_after = {t: current[t].unionByName(plan[t].drop("first_rank")) for t in LOOKUPS}
    rows = staged.select(F.col("id").alias("staging_id"), "load_rank", *wh.DETAIL_COLUMNS)
    details = assign_dense_ids(rows, ["load_rank", "staging_id"], max_id(current["books_details"]))
    plan["books_details"] = details.select(*TABLES["books_details"].fieldNames(), "load_rank")
    match = [F.col("id").alias("books_details_id"), F.col("title").alias("__d_title"),
             F.col("upc").alias("__d_upc")]
    known = current["books_details"].select(*match, F.lit(0).alias("__d_rank")).unionByName(
        details.select(*match, F.col("load_rank").alias("__d_rank")))
    joined = staged.join(known, (F.col("title") == F.col("__d_title")) & (F.col("upc") == F.col("__d_upc"))
                         & (F.col("__d_rank") <= F.col("load_rank")), "left")
    facts = wh.lookup_keys(joined, lookups_after).select(
        F.col("id").alias("staging_id"), "load_rank", "books_details_id", *wh.FACT_MEASURES,
        "category_id", "rating_id", "availability_id", "product_type_id",
        F.col("load_ts").alias("created_at"))
    order = ["load_rank", "staging_id", F.col("books_details_id").asc_nulls_first()]
    facts = assign_dense_ids(facts, order, max_id(current["books_fact"]))
    plan["books_fact"] = facts.select(*TABLES["books_fact"].fieldNames(), "load_rank")
    return plan


def check_plan(plan: dict[str, DataFrame], current: dict[str, DataFrame]) -> None:
    """Lookup values stay unique and every fact key resolves, before anything is written."""
    dims = {t: current[t].unionByName(plan[t].select(*current[t].columns)) for t in LOOKUPS}
    assert_no_violations(check_unique_all({t: (dims[t], ("id", c)) for t, c in LOOKUPS.items()}),
                         "lookup uniqueness")
    dims["books_details"] = current["books_details"].unionByName(
        plan["books_details"].select(*current["books_details"].columns))
    assert_no_violations(check_foreign_keys(plan["books_fact"], dims), "fact keys")


def _plan_dir(root: str, run_id: str, name: str) -> str:
    return os.path.join(root, "_load_plans", run_id, name)


def _publish(spark: SparkSession, root: str, ledger: Ledger, run_id: str, stop_after=None) -> None:
    entries = (ledger.read().filter((F.col("run_id") == run_id)
                                    & F.col("entry").isin("intent", "done")).collect())
    done = {e.name for e in entries if e.entry == "done"}
    intents = {e.name: e for e in entries if e.entry == "intent"}
    for n, table in enumerate(PUBLISH_ORDER):
        if table in done or not store.exists(spark, _plan_dir(root, run_id, table)):
            continue
        rows = spark.read.schema(TABLES[table]).parquet(_plan_dir(root, run_id, table))
        resumed = table in intents
        if resumed:
            intent = intents[table]
        else:
            bounds = rows.agg(F.min("id"), F.max("id")).first()
            ledger.add([(run_id, "intent", table, None, None, None, None, None, bounds[0], bounds[1])])
            intent = ledger.read().filter((F.col("run_id") == run_id) & (F.col("entry") == "intent")
                                          & (F.col("name") == table)).first()
        if intent.first_id is not None:
            # A stop inside the append may have left some of the rows in the table.
            there = (store.read_store_table(spark, root, table).select("id")
                     .filter(F.col("id").between(intent.first_id, intent.last_id)))
            store.append(rows.join(there, "id", "left_anti") if resumed else rows, root, table)
        ledger.add([(run_id, "done", table, None, None, None, None, None, None, None)])
        if stop_after is not None and n + 1 >= stop_after:
            raise InterruptedError(f"stopped after publishing {table}")
    status = spark.read.parquet(_plan_dir(root, run_id, STATUS))
    entry = next((kind for kind, column in (("batch", "staged_rows"), ("build", "build"))
                  if column in status.columns), "crawl")
    ledger.add_frame(status.select(
        F.lit(run_id).alias("run_id"), F.lit(entry).alias("entry"), F.lit(None).cast("string")
        .alias("name"), "crawl_id", "status", "load_ts", "staged", "facts",
        F.lit(None).cast("long").alias("first_id"), F.lit(None).cast("long").alias("last_id")))
    ledger.add([(run_id, "published", None, None, None, None, None, None, None, None)])


def finish_interrupted(spark: SparkSession, root: str, ledger: Ledger,
                       stop_after: int | None = None) -> list[str]:
    """Publish what is left of every planned but unpublished run; returns their ids."""
    entries = ledger.read()
    planned = {r.run_id for r in entries.filter(F.col("entry") == "planned").collect()}
    published = {r.run_id for r in entries.filter(F.col("entry") == "published").collect()}
    unfinished = sorted(planned - published)
    for run_id in unfinished:
        log.info("finishing interrupted run %s", run_id)
        _publish(spark, root, ledger, run_id, stop_after)
    return unfinished


def plan_status(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The per-crawl status rows a plan recorded (with any extra counts it carries)."""
    return spark.read.parquet(_plan_dir(root, run_id, STATUS))


def planned_rows(spark: SparkSession, root: str, run_id: str, table: str) -> DataFrame:
    """The rows that a plan adds to a table."""
    return spark.read.schema(TABLES[table]).parquet(_plan_dir(root, run_id, table))


def publish_plan(spark: SparkSession, root: str, ledger: Ledger, plan: dict[str, DataFrame],
                 stop_after: int | None = None) -> str:
    """Write ``plan`` (rows per table plus ``status``) to a plan folder, record it, then
    append it table by table under the ledger; returns the run id."""
    run_id = uuid.uuid4().hex
    for name, df in plan.items():
        df.write.mode("errorifexists").parquet(_plan_dir(root, run_id, name))
    ledger.add([(run_id, "planned", None, None, None, None, None, None, None, None)])
    _publish(spark, root, ledger, run_id, stop_after)
    return run_id


def resume_crawl_loads(spark: SparkSession, pages: DataFrame, root: str,
                       stop_after: int | None = None) -> DataFrame:
    """Load all crawls not yet recorded, finishing an interrupted run first.

    Returns one row per crawl recorded in the ledger: status, load_ts, staged, facts.
    ``stop_after`` stops after that many table appends (to exercise a restart).
    """
    store.create_warehouse(spark, root)
    ledger = Ledger(spark, root)
    finish_interrupted(spark, root, ledger, stop_after)
    pending = pages
    if store.exists(spark, ledger.path):
        recorded = ledger.read().filter(F.col("entry") == "crawl").select("crawl_id")
        pending = pages.join(recorded, "crawl_id", "left_anti")
    if pending.limit(1).count() > 0:
        current = {t: store.read_store_table(spark, root, t) for t in PUBLISH_ORDER}
        plan = plan_crawls(pending, current)
        check_plan(plan, current)
        publish_plan(spark, root, ledger, plan, stop_after)
    crawls = ledger.read().filter(F.col("entry") == "crawl")
    return crawls.select("crawl_id", "status", "load_ts", "staged", "facts")
