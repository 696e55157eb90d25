"""Loading: cleaned batches into staging, staging batches into the star schema, and
whole crawls end to end.

Every write is an append to a table of the store (``quire.sources.store``). All checks
run before the first write of a step group, so a failed check leaves every table as it
was: the staging checks guard the staging append, and the lookup uniqueness and fact
key checks guard the warehouse appends, which go lookups and details first, facts last.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import warehouse as wh
from quire.operators.cleaning import clean_records
from quire.operators.constraints import (assert_no_violations, check_foreign_keys,
                                         check_unique_all, staging_rule_violations)
from quire.operators.keys import assign_dense_ids, max_id
from quire.schemas import LOOKUPS, MONEY_COLUMNS, RAW_BOOKS, TABLES, WAREHOUSE_TABLES
from quire.session import cut_lineage
from quire.sources import store

log = logging.getLogger("quire.etl")

LOOKUP_TABLES = tuple(LOOKUPS)


class BatchRejected(ValueError):
    """A batch broke a staging constraint; nothing was written."""


def now() -> dt.datetime:
    """One load time per transaction, taken once on the driver."""
    return dt.datetime.now().replace(tzinfo=None)


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create absent tables empty with their fixed schemas; report each table's row count."""
    created = store.create_warehouse(spark, root)
    frames = [store.read_store_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), F.lit(created[t]).alias("created"),
                      "row_count") for t in WAREHOUSE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: store.read_store_table(spark, root, t) for t in WAREHOUSE_TABLES}


def finish_open_loads(spark: SparkSession, root: str) -> None:
    """Publish what a stopped crawl load had planned, so no other load takes its ids."""
    from quire.plans.resume import Ledger, finish_interrupted

    finish_interrupted(spark, root, Ledger(spark, root))


# -- staging -----------------------------------------------------------------------------

#: Order in which cleaned rows take staging ids. Hosts of one crawl repeat page numbers, so the
#: links to book and picture, which name the host, decide between cards of equal position.
STAGING_ORDER = ("page_no", "card_pos", "book_url", "book_thumbnail_url")


def staging_rows(cleaned: DataFrame, existing: DataFrame, load_ts) -> DataFrame:
    """The rows a load appends: ids after the existing ones in (page_no, card_pos) order,
    money rounded to the stored decimals, one load time. Checkpointed, so the ids are
    fixed before anything is written."""
    ranked = assign_dense_ids(cleaned, list(STAGING_ORDER), max_id(existing))
    rows = ranked.withColumns({c: F.col(c).cast("decimal(10,2)") for c in MONEY_COLUMNS}) \
        .withColumn("created_at", wh.wall_clock(load_ts))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in RAW_BOOKS.fields])


def load_staging(spark: SparkSession, root: str, cleaned: DataFrame, load_ts=None) -> DataFrame:
    """Check a cleaned batch, then append it to staging; returns the appended rows.

    Raises ``BatchRejected`` (writing nothing) if any row lacks a title, has a text
    longer than its column or a money value beyond ``decimal(10,2)``.
    """
    load_ts = load_ts or now()
    violations = staging_rule_violations(cleaned, ("page_no", "card_pos"))
    found = violations.limit(5).collect()
    if found:
        raise BatchRejected(f"batch refused by staging checks, e.g. {found[0].asDict()}")
    store.create_if_absent(spark, root, "raw_books")
    finish_open_loads(spark, root)
    existing = store.read_store_table(spark, root, "raw_books")
    rows = staging_rows(cleaned, existing, load_ts)
    store.append(rows, root, "raw_books")
    log.info("staged %d rows at %s", rows.count(), load_ts)
    return rows


# -- star schema ---------------------------------------------------------------------------

@dataclass
class StarBatch:
    """What one warehouse build appends, computed and checked before any write."""

    members: dict[str, DataFrame]
    details: DataFrame
    facts: DataFrame


def plan_star_batch(batch: DataFrame, current: dict[str, DataFrame], load_ts) -> StarBatch:
    """New lookup members, details rows and fact rows for ``batch`` (staging rows)."""
    members = wh.new_members_by_dimension(batch, current)
    lookups_after = {t: current[t].unionByName(members[t].select(*current[t].columns))
                     for t in LOOKUP_TABLES}
    details_new = wh.details_rows(batch, current["books_details"])
    details_after = current["books_details"].unionByName(
        details_new.select(*current["books_details"].columns))
    facts = wh.fact_rows(batch, details_after, lookups_after, wh.wall_clock(load_ts))
    order = [F.col("staging_id"), F.col("books_details_id").asc_nulls_first()]
    facts = assign_dense_ids(facts, order, max_id(current["books_fact"]))
    return StarBatch(members, details_new.drop("staging_id"),
                     facts.select(*TABLES["books_fact"].fieldNames()))


def check_star_batch(plan: StarBatch, current: dict[str, DataFrame]) -> None:
    """Lookup values stay unique and every non-null fact key exists, before writing."""
    after = {t: (current[t].unionByName(plan.members[t].select(*current[t].columns)), ("id", c))
             for t, c in LOOKUPS.items()}
    assert_no_violations(check_unique_all(after), "lookup uniqueness")
    dims = {t: current[t].unionByName(plan.members[t].select(*current[t].columns))
            for t in LOOKUP_TABLES}
    dims["books_details"] = current["books_details"].unionByName(
        plan.details.select(*current["books_details"].columns))
    assert_no_violations(check_foreign_keys(plan.facts, dims), "fact keys")


def build_star_schema(spark: SparkSession, root: str, batch_ts=None, load_ts=None,
                      batch: DataFrame | None = None, scope: str = "batch",
                      stop_after: int | None = None) -> DataFrame:
    """Load one staging batch into the star schema and return the new fact rows.

    The batch is ``batch`` if given, else the staging rows loaded at ``batch_ts``
    (default: the latest load). ``scope="all"`` reloads all of staging on every build,
    so details and facts of books loaded before are added again.

    All rows are planned and checked first and appended under the store's load ledger. A build
    that stopped half way is finished by the next one; if that is for the same batch, it adds
    nothing more. ``stop_after`` stops after that many table appends (to exercise a restart).
    """
    from quire.plans.resume import Ledger, finish_interrupted, plan_status, planned_rows, publish_plan

    store.create_warehouse(spark, root)
    ledger = Ledger(spark, root)
    finished = finish_interrupted(spark, root, ledger, stop_after)
    current = tables(spark, root)
    name = "all" if scope == "all" else "given"
    if batch is None:
        staged = current["raw_books"]
        if scope != "all":
            batch_ts = batch_ts or staged.agg(F.max("created_at")).first()[0]
            name = str(batch_ts)
        batch = staged if scope == "all" else wh.batch_rows(staged, batch_ts)
    for run_id in finished:
        if name != "given" and "build" in (status := plan_status(spark, root, run_id)).columns and (
                status.first().build == name):
            return planned_rows(spark, root, run_id, "books_fact")
    load_ts = load_ts or now()
    plan = plan_star_batch(batch, current, load_ts)
    check_star_batch(plan, current)
    status = plan.facts.agg(F.count(F.lit(1)).alias("facts")).select(
        F.lit(None).cast("long").alias("crawl_id"), F.lit("loaded").alias("status"), F.lit(name).alias("build"),
        wh.wall_clock(batch_ts or load_ts).alias("load_ts"), F.lit(None).cast("long").alias("staged"), "facts")
    run_id = publish_plan(spark, root, ledger, {
        **plan.members, "books_details": plan.details, "books_fact": plan.facts, "status": status}, stop_after)
    return planned_rows(spark, root, run_id, "books_fact")


# -- whole crawls ----------------------------------------------------------------------------

@dataclass
class CrawlLoad:
    extracted: int
    cleaned: int
    staged: int
    facts: int
    net_repairs: int
    list_repairs: int

    def as_rows(self) -> list[tuple[str, int]]:
        return [("extracted", self.extracted), ("cleaned", self.cleaned),
                ("staged", self.staged), ("facts", self.facts),
                ("net_repairs", self.net_repairs), ("list_repairs", self.list_repairs)]


def clean_with_counts(records: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Clean a batch (checkpointed once) and count rows read, clean rows and repairs."""
    flagged = cut_lineage(clean_records(records, with_flags=True))
    counts = flagged.agg(F.count(F.lit(1)).alias("cleaned"),
                         F.count_if("net_violation").alias("net_repairs"),
                         F.count_if("list_violation").alias("list_repairs")).first().asDict()
    return flagged.drop("net_violation", "list_violation"), counts


def run_crawl(spark: SparkSession, root: str, records: DataFrame, load_ts,
              crawl_id: int | None = None, stop_after: int | None = None) -> CrawlLoad:
    """Clean one crawl's records, stage them and load that batch into the star schema.

    If the staging checks fail nothing is written and ``BatchRejected`` propagates.
    All rows are planned and checked first, then appended table by table under the
    store's load ledger, so a run stopped half way is finished by the next run on the
    store instead of being written twice; a crawl finished that way is not loaded again.
    ``stop_after`` stops after that many table appends (to exercise a restart).
    """
    from quire.plans.resume import Ledger, finish_interrupted, plan_status, publish_plan

    store.create_warehouse(spark, root)
    ledger = Ledger(spark, root)
    for run_id in finish_interrupted(spark, root, ledger, stop_after):
        done = plan_status(spark, root, run_id)
        if crawl_id is not None:
            row = done.filter(F.col("crawl_id") == crawl_id).first()
            if row is not None:
                return CrawlLoad(row.extracted, row.cleaned, row.staged, row.facts,
                                 row.net_repairs, row.list_repairs)
    records = cut_lineage(records.select(*[c for c in records.columns if c != "crawl_id"]))
    extracted = records.count()
    if extracted == 0:
        log.info("no records: nothing to load")
        return CrawlLoad(0, 0, 0, 0, 0, 0)
    cleaned, counts = clean_with_counts(records)
    log.info("extracted %d, cleaned %d", extracted, counts["cleaned"])
    violations = staging_rule_violations(cleaned, ("page_no", "card_pos")).limit(5).collect()
    if violations:
        raise BatchRejected(f"batch refused by staging checks, e.g. {violations[0].asDict()}")
    current = tables(spark, root)
    staged = staging_rows(cleaned, current["raw_books"], load_ts)
    star = plan_star_batch(staged, current, load_ts)
    check_star_batch(star, current)
    load = CrawlLoad(extracted, counts["cleaned"], staged.count(), star.facts.count(),
                     counts["net_repairs"], counts["list_repairs"])
    status = spark.createDataFrame(
        [(crawl_id, "loaded", load_ts, load.staged, load.facts, load.extracted, load.cleaned,
          load.net_repairs, load.list_repairs)],
        "crawl_id bigint, status string, load_ts timestamp_ntz, staged bigint, facts bigint, "
        "extracted bigint, cleaned bigint, net_repairs bigint, list_repairs bigint")
    plan = {"raw_books": staged, **star.members, "books_details": star.details,
            "books_fact": star.facts, "status": status}
    publish_plan(spark, root, ledger, plan, stop_after)
    log.info("staged %d, facts %d", load.staged, load.facts)
    return load


def stage_counts(spark: SparkSession, load: CrawlLoad) -> DataFrame:
    return spark.createDataFrame(load.as_rows(), "stage string, row_count bigint")


def rebuild_all_scope(spark: SparkSession, root: str, builds: int = 2, load_ts=None
                      ) -> DataFrame:
    """Run the all-of-staging build ``builds`` times; table sizes after each."""
    rows = []
    names = ("books_details", "books_fact", "category_info", "rating_info",
             "availability_info", "product_type")
    for build in range(1, builds + 1):
        build_star_schema(spark, root, load_ts=load_ts, scope="all")
        for t in names:
            n = store.read_store_table(spark, root, t).count()
            rows.append((build, t, n))
    return spark.createDataFrame(rows, "build int, table_name string, row_count bigint")

