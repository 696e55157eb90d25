"""From stored pages to scraped records, per crawl, with rejects and counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import url_host
from quire.operators import pages as ops
from quire.operators.cleaning import clean_records
from quire.operators.constraints import staging_rule_violations
from quire.schemas import CRAWL_RECORDS
from quire.session import cut_lineage


@dataclass
class Extraction:
    """What one extraction run produces: records, the set-aside input, per-crawl counts."""

    counting: DataFrame
    records: DataFrame
    rejects: DataFrame
    summary: DataFrame


class MalformedInput(ValueError):
    """Raised under ``on_error="fail"`` when a card or detail page cannot be read."""


def extract(pages: DataFrame, on_error: str = "set_aside") -> Extraction:
    """Read every crawl's pages once and derive records, rejects and the crawl summary.

    ``pages`` must carry the page-store schema (read it with ``read_table``). The
    readings are checkpointed so the three results share one reading pass. Malformed
    cards and detail pages are set aside with a reason; ``on_error="fail"`` raises
    instead, stopping at the first unreadable page.
    """
    counting = ops.counting_pages(pages)
    rejects = ops.rejects(counting)
    if on_error == "fail":
        first = rejects.select("crawl_id", "url", "kind", "reason").limit(1).collect()
        if first:
            raise MalformedInput(f"unreadable page: {first[0].asDict()}")
    elif on_error != "set_aside":
        raise ValueError("on_error must be 'set_aside' or 'fail'")
    records = ops.records(counting)
    return Extraction(counting, records, rejects, crawl_summary(pages, counting, records))


def crawl_summary(pages: DataFrame, counting: DataFrame, records: DataFrame) -> DataFrame:
    """Per crawl: listing pages, reachable pages, cards and records, rejects, failed
    detail fetches and the first and last fetch time."""
    reach = ops.reachable_pages(counting).select("crawl_id", "url", F.lit(True).alias("reached"))
    listing, detail = F.col("kind") == "listing", F.col("kind") == "detail"
    malformed = F.filter("listing.items", lambda card: card["reason"].isNotNull())
    found = counting.join(reach, ["crawl_id", "url"], "left").groupBy("crawl_id").agg(
        F.count_if(listing).alias("listing_pages"),
        F.count("reached").alias("reachable_pages"),
        F.sum(F.when(F.col("reached"), F.size("listing.items"))).alias("cards"),
        F.sum(F.when(F.col("reached"), F.size(malformed))).alias("rejected_cards"),
        F.count_if(detail & (F.col("status") == 200) & F.col("detail.reason").isNotNull()).alias(
            "rejected_details"),
        F.count_if(detail & (F.col("status") != 200)).alias("failed_details"))
    recs = records.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("records"))
    times = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("first_fetch"),
                                          F.max("fetched_at").alias("last_fetch"))
    counts = ["listing_pages", "reachable_pages", "cards", "records", "rejected_cards",
              "rejected_details", "failed_details"]
    return times.join(found, "crawl_id", "left").join(recs, "crawl_id", "left").select(
        "crawl_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in counts],
        "first_fetch", "last_fetch")


def site_history(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Per site: crawls, crawls with records, first and last fetch of its stored pages,
    records and distinct UPCs seen. A record belongs to the site of its book's page."""
    stored = pages.groupBy(url_host("url").alias("host")).agg(
        F.count_distinct("crawl_id").alias("crawls"), F.min("fetched_at").alias("first_crawl"),
        F.max("fetched_at").alias("last_crawl"))
    seen = records.groupBy(url_host("book_url").alias("host")).agg(
        F.count_distinct("crawl_id").alias("crawls_with_records"),
        F.count(F.lit(1)).alias("records"), F.count_distinct("upc").alias("distinct_upcs"))
    counted = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
               for c in ("crawls_with_records", "records", "distinct_upcs")}
    return stored.join(seen, "host", "left").withColumns(counted).select(
        "host", "crawls", "crawls_with_records", "first_crawl", "last_crawl", "records",
        "distinct_upcs")


def catalogue_changes(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Each crawl with records against its site's previous crawl with records: books added,
    removed, repriced and kept (a book is a UPC; its first record stands)."""
    times = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("first_fetch"))
    crawls = (records.groupBy("crawl_id").agg(F.min(url_host("book_url")).alias("host"))
              .join(times, "crawl_id"))
    # One row per crawl: ordering the crawls of a site touches no page or record rows.
    site = Window.partitionBy("host").orderBy("first_fetch", "crawl_id")
    order = crawls.select("crawl_id", "host",
                          F.lag("crawl_id").over(site).alias("previous_crawl_id"))
    books = (records.filter(F.col("upc").isNotNull()).groupBy("crawl_id", "upc")
             .agg(F.min_by("price", F.struct("page_no", "card_pos")).alias("price")))
    nxt = order.filter(F.col("previous_crawl_id").isNotNull()).select(
        F.col("previous_crawl_id").alias("__prev"), F.col("crawl_id").alias("__next"))
    before = books.join(nxt, F.col("crawl_id") == F.col("__prev")).select(
        F.col("__next").alias("crawl_id"), "upc", F.col("price").alias("__old"))
    now = books.select("crawl_id", "upc", F.col("price").alias("__new"))
    both = now.join(before, ["crawl_id", "upc"], "full_outer")
    counts = both.groupBy("crawl_id").agg(
        F.count_if(F.col("__old").isNull() & F.col("__new").isNotNull()).alias("added"),
        F.count_if(F.col("__new").isNull() & F.col("__old").isNotNull()).alias("removed"),
        F.count_if(F.col("__new").isNotNull() & F.col("__old").isNotNull()
                   & ~F.col("__new").eqNullSafe(F.col("__old"))).alias("repriced"),
        F.count_if(F.col("__new").isNotNull() & F.col("__old").isNotNull()
                   & F.col("__new").eqNullSafe(F.col("__old"))).alias("kept"))
    return (order.join(counts, "crawl_id", "left")
            .select("crawl_id", "host", "previous_crawl_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("added", "removed", "repriced", "kept")]))


def book_lifecycle(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Each book (host and UPC) over the crawls that have records of its host: where it was
    first and last listed, in how many crawls, how many between lack it, and whether the last
    crawl lists it. Its title is that of its first card in its last crawl."""
    times = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("seen"))
    recs = records.withColumn("host", url_host("book_url"))
    # One row per crawl and host: numbering the crawls of a site touches no record rows.
    site = Window.partitionBy("host")
    crawls = (recs.select("host", "crawl_id").distinct().join(times, "crawl_id")
              .withColumns({"number": F.row_number().over(site.orderBy("seen", "crawl_id")),
                            "last": F.count(F.lit(1)).over(site)}))
    books = (recs.filter(F.col("upc").isNotNull()).groupBy("host", "upc", "crawl_id")
             .agg(F.min_by("title", F.struct("page_no", "card_pos", "title")).alias("title"))
             .join(crawls, ["host", "crawl_id"]))
    return books.groupBy("host", "upc").agg(
        F.max_by("title", "number").alias("title"),
        F.min_by("crawl_id", "number").alias("first_crawl_id"),
        F.max_by("crawl_id", "number").alias("last_crawl_id"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"),
        F.count(F.lit(1)).alias("crawls"),
        (F.max("number") - F.min("number") + 1 - F.count(F.lit(1))).alias("missed"),
        (F.max("number") == F.max("last")).alias("listed"))


def current_catalogue(pages: DataFrame, counting: DataFrame) -> DataFrame:
    """The books each site lists now, although crawls break off or miss pages.

    A crawl lists a book if a well-formed card on a reachable page links to it. It is full for a
    site if it reached a listing page there and has none left to fetch. A book stays until a crawl
    after the last one listing it is full for its site. Returned are the books that have a record
    in some crawl, with the fields of their latest one: ``book_url``, ``listed_crawl_id`` and
    ``record_crawl_id`` (last crawl that lists it and that has a record of it) and the record.
    """
    crawls = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("first"))
    # One row per crawl: numbering the crawls touches no page rows.
    crawls = cut_lineage(crawls.select(
        "crawl_id", F.row_number().over(Window.orderBy("first", "crawl_id")).alias("number")))
    reach = cut_lineage(ops.reachable_pages(counting))
    listed = (ops.cards(counting).filter(~F.col("malformed"))
              .join(reach.select("crawl_id", F.col("url").alias("page_url")), ["crawl_id", "page_url"], "left_semi")
              .join(crawls, "crawl_id").groupBy("book_url")
              .agg(F.max(F.struct("number", "crawl_id")).alias("listed")))
    broken = (ops.missing_fetches(counting).filter(F.col("kind") == "listing")
              .select("crawl_id", url_host("url").alias("site")))
    full = (reach.select("crawl_id", url_host("url").alias("site")).distinct()
            .join(broken, ["crawl_id", "site"], "left_anti").join(crawls, "crawl_id")
            .groupBy("site").agg(F.max("number").alias("last_full")))
    fields = [c for c in CRAWL_RECORDS.fieldNames() if c not in ("crawl_id", "page_no", "card_pos", "book_url")]
    newest = F.struct(F.col("number"), -F.col("page_no"), -F.col("card_pos"))
    records = (ops.records(counting).join(crawls, "crawl_id").groupBy("book_url")
               .agg(F.max_by(F.struct("crawl_id", *fields), newest).alias("record")))
    return (listed.withColumn("site", url_host("book_url")).join(full, "site", "left")
            .filter(F.col("last_full").isNull() | (F.col("last_full") <= F.col("listed.number")))
            .join(records, "book_url")
            .select("book_url", F.col("listed.crawl_id").alias("listed_crawl_id"),
                    F.col("record.crawl_id").alias("record_crawl_id"), *[f"record.{c}" for c in fields]))


def clean_by_crawl(records: DataFrame) -> DataFrame:
    """Clean each crawl's records as a batch of its own (dedup, means and repairs never
    look across crawls)."""
    return clean_records(records, group=("crawl_id",))


def bounds_by_crawl(records: DataFrame) -> DataFrame:
    """Per crawl, cleaned records staging would refuse, one row per rule with the value."""
    cleaned = clean_by_crawl(records)
    found = staging_rule_violations(cleaned, ("crawl_id", "page_no", "card_pos"))
    return found.filter(F.col("rule") != "title_null")
