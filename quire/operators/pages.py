"""Page-store operators: counting rows, the reading pass, cards, detail fields,
reachable listing pages and the card/detail pairing.

Within a crawl each URL may have been fetched several times; only its *counting row*
matters: the latest ``fetched_at``, then status 200 first, then the greatest HTML. A 64-bit
hash stands for the HTML while counting rows are picked; only pages whose last fetches tie
are looked up again and compared by their HTML, so no step shuffles all markup.

The reading pass runs once, map-side, over the fetches that succeeded; the counting
row is then chosen among the compact readings. All later operators are joins and
aggregations on (crawl_id, url) or (crawl_id, page_no); reachability is computed with
per-crawl aggregates, never with a window over a whole crawl, so one huge site does
not become one task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.functions import markup, pagepass
from quire.functions.text import (first_integer, listing_page_number, page_kind,
                                  parse_count, url_host)
from quire.session import cut_lineage

_KEYS = ["crawl_id", "url", "fetched_at", "status", "kind", "page_no", "html_hash"]


def _ship_readers() -> None:
    """Send the page readers to executors by value, so workers need no install."""
    from pyspark import cloudpickle

    for module in (markup, pagepass):
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass


def describe_fetches(pages: DataFrame) -> DataFrame:
    """Stored fetches with host, page kind, listing number and an HTML hash."""
    return pages.select(
        "crawl_id", "url", "status", "fetched_at",
        url_host("url").alias("host"), page_kind("url").alias("kind"),
        listing_page_number("url").alias("page_no"),
        F.xxhash64(F.coalesce(F.col("html"), F.lit(""))).alias("html_hash"),
        "html")


def _winner_order() -> Column:
    """Counting-row order: latest fetch, then status 200, then the markup hash."""
    return F.struct(F.col("fetched_at"), (F.col("status") == 200).alias("ok"),
                    F.col("html_hash"))


def _latest_first(df: DataFrame, payload: list[str]) -> DataFrame:
    """Keep each (crawl_id, url)'s counting row (``payload`` columns), ``fetches`` and ``tied``:
    whether fetches of equal time and status have other markup.

    An aggregation rather than a window: its partial step runs before the shuffle, so
    a page stored many times over collapses to one row per task before it moves.
    """
    order = _winner_order()
    other_end = F.max(F.struct("fetched_at", order["ok"], F.bitwise_not("html_hash").alias("no")))
    return (df.groupBy("crawl_id", "url")
            .agg(F.max_by(F.struct(*payload, "html_hash"), order).alias("__best"),
                 other_end.alias("__other"), F.count(F.lit(1)).alias("fetches"))
            .select("crawl_id", "url", *[F.col(f"__best.{c}").alias(c) for c in payload], "fetches",
                    (F.bitwise_not("__other.no") != F.col("__best.html_hash")).alias("tied")))


def page_index(pages: DataFrame) -> DataFrame:
    """One row per (crawl_id, url): host, kind, page_no, the counting row's status and
    fetched_at, and how many rows were stored for the pair. Markup decides only between failed
    fetches, so that of fetched pages stays where it is."""
    failed = F.when(F.col("status") != 200, F.col("html"))
    order = F.struct("fetched_at", (F.col("status") == 200).alias("ok"), failed.alias("html"))
    rows = pages.groupBy("crawl_id", "url").agg(
        F.max_by(F.struct("status", "fetched_at"), order).alias("last"), F.count(F.lit(1)).alias("fetches"))
    return rows.select("crawl_id", "url", url_host("url").alias("host"), page_kind("url").alias("kind"),
                       listing_page_number("url").alias("page_no"), "last.status", "last.fetched_at",
                       "fetches")


def fetch_counts(pages: DataFrame) -> DataFrame:
    """(crawl_id, kind, status): stored rows and distinct URLs, repeats included."""
    fetches = pages.select("crawl_id", "url", "status", page_kind("url").alias("kind"))
    return fetches.groupBy("crawl_id", "kind", "status").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_distinct("url").alias("urls"))


def read_fetches(pages: DataFrame) -> DataFrame:
    """Run the reading pass over every stored fetch (only status-200 markup is read).

    Pages are read where they lie. For a table stored as few large row groups, the setting
    ``spark.quire.readingPartitions`` spreads the markup over that many tasks first.
    """
    _ship_readers()
    described = describe_fetches(pages).withColumn(
        "html", F.when(F.col("status") == 200, F.col("html")))
    spark = pages.sparkSession
    spread = spark.conf.get("spark.quire.readingPartitions", None)
    if spread:
        described = described.repartition(int(spread))
    keys = described.select(*_KEYS).schema
    out_schema = pagepass.output_schema(StructType(list(keys.fields)))
    return described.select(*_KEYS, "html").mapInArrow(
        partial(pagepass.read_pages, key_names=list(_KEYS)), out_schema)


def counting_pages(pages: DataFrame) -> DataFrame:
    """One row per (crawl_id, url): the reading of its counting row, plus ``fetches``.

    The readings are materialized, since several operators consume them. Where the last fetches
    of a page tie in time and status, their markup is then compared and the greatest one read.
    """
    counting = cut_lineage(_counting_row(read_fetches(pages)))
    tied = counting.filter("tied").select("crawl_id", "url", "fetched_at", "fetches")
    if tied.isEmpty():
        return counting.drop("tied")
    last = F.max(F.struct((F.col("status") == 200).alias("ok"), "html", "status")).alias("last")
    compared = (pages.join(tied, ["crawl_id", "url", "fetched_at"])
                .groupBy("crawl_id", "url", "fetched_at", "fetches").agg(last)
                .select("crawl_id", "url", "fetched_at", "fetches", "last.status", "last.html"))
    settled = (_counting_row(read_fetches(compared)).drop("fetches")
               .join(tied.select("crawl_id", "url", "fetches"), ["crawl_id", "url"]))
    return cut_lineage(counting.filter(~F.col("tied")).unionByName(settled)).drop("tied")


def latest_readings(readings: DataFrame) -> DataFrame:
    """The reading of each (crawl_id, url) that ``counting_pages_from_readings`` would choose, with all
    its columns, so that later readings can be put beside it."""
    rest = [c for c in readings.columns if c not in ("crawl_id", "url")]
    return (readings.groupBy("crawl_id", "url").agg(F.max_by(F.struct(*rest), _winner_order()).alias("last"))
            .select("crawl_id", "url", "last.*").select(*readings.columns))


def counting_pages_from_readings(readings: DataFrame) -> DataFrame:
    """The counting row per (crawl_id, url) among readings of stored fetches. Without the markup,
    its hash decides between fetches of equal time and status."""
    return _counting_row(readings).drop("tied")


def _counting_row(readings: DataFrame) -> DataFrame:
    return _latest_first(readings, ["status", "fetched_at", "kind", "page_no", "listing",
                                    "detail", "rejected_html"])


def listing_pages(counting: DataFrame) -> DataFrame:
    """Counting listing pages with status 200, with card count and next flag."""
    return (counting.filter((F.col("kind") == "listing") & (F.col("status") == 200))
            .select("crawl_id", "url", "page_no", "fetched_at", "listing"))


def cards(counting: DataFrame) -> DataFrame:
    """One row per product card of each fetched listing page, in document order."""
    exploded = listing_pages(counting).select(
        "crawl_id", "page_no", F.col("url").alias("page_url"),
        F.explode("listing.items").alias("card"))
    return exploded.select(
        "crawl_id", "page_no", F.col("card.card_pos").alias("card_pos"), "page_url",
        "card.title", "card.price_text", "card.rating_word", "card.availability_text",
        "card.book_url", "card.book_thumbnail_url",
        F.col("card.reason").isNotNull().alias("malformed"),
        F.col("card.reason").alias("reason"))


def listing_summary(counting: DataFrame) -> DataFrame:
    """Per fetched listing page: cards, malformed cards and the next flag."""
    pages = listing_pages(counting)
    malformed = F.size(F.filter("listing.items", lambda c: c["reason"].isNotNull()))
    return pages.select("crawl_id", "page_no", "url",
                        F.col("listing.cards").alias("cards"),
                        malformed.cast("int").alias("malformed_cards"),
                        F.col("listing.has_next").alias("has_next"))


def detail_fields(counting: DataFrame) -> DataFrame:
    """Per fetched detail page: category, description, attribute texts, quantity,
    review count and the malformed flag (with its reason)."""
    return _detail_columns(counting).filter(F.col("malformed").isNotNull()).drop("status")


def _detail_columns(counting: DataFrame) -> DataFrame:
    """``detail_fields`` beside the status of every page; null where no detail page was fetched."""
    read = (F.col("kind") == "detail") & (F.col("status") == 200)
    attrs = F.map_from_entries(F.transform(
        F.coalesce(F.col("detail.attributes"), F.array()),
        lambda a: F.struct(a["header"], a["value"])))
    out = counting.select("crawl_id", "url", "status", "fetched_at",
                          F.col("detail.category").alias("category"),
                          F.col("detail.product_description").alias("product_description"),
                          attrs.alias("__attrs"),
                          F.when(read, F.col("detail.reason").isNotNull()).alias("malformed"),
                          F.col("detail.reason").alias("reason"))
    fields = {name: F.col("__attrs")[header] for header, name in markup.ATTRIBUTE_HEADERS.items()}
    out = out.withColumns(fields)
    ok = ~F.col("malformed")
    return out.select(
        "crawl_id", "url", "status", "fetched_at", "category", "product_description", "upc",
        "product_type", "price_excl_tax", "price_incl_tax", "tax", "stock_text",
        "reviews_text", first_integer("stock_text").alias("available_quantity"),
        F.when(ok, parse_count("reviews_text")).alias("no_of_reviews"), "malformed", "reason")


def attribute_pairs(counting: DataFrame) -> DataFrame:
    """(crawl_id, url, header, value, occurrences) of well-formed detail pages."""
    pages = counting.filter((F.col("kind") == "detail") & (F.col("status") == 200)
                            & F.col("detail.reason").isNull())
    return (pages.select("crawl_id", "url", F.explode("detail.attributes").alias("a"))
            .select("crawl_id", "url", "a.header", "a.value", "a.occurrences"))


def reachable_pages(counting: DataFrame) -> DataFrame:
    """Listing pages the crawler would have visited, per crawl and host.

    A URL is usable if it counts with status 200 and holds a card. Page N is reachable when each
    number up to N has a usable URL and each number before N a usable URL with a next link; a
    number may have several URLs. Per run the first break is the smaller of the first number
    without a usable URL, found by an anti-join of numbers against their successors, and one past
    the first number without a next link. Both are map-side-combined ``min`` aggregates.
    """
    run = ["crawl_id", "host"]
    usable = (counting.filter((F.col("kind") == "listing") & (F.col("page_no") >= 1)
                              & (F.col("status") == 200) & (F.col("listing.cards") > 0))
              .select("crawl_id", url_host("url").alias("host"), "page_no", "url",
                      F.col("listing.cards").alias("cards"), F.col("listing.has_next").alias("has_next")))
    numbers = usable.groupBy(*run, "page_no").agg(F.max("has_next").alias("goes_on"))
    following = numbers.select(*run, (F.col("page_no") + 1).alias("page_no")).unionByName(
        numbers.select(*run).distinct().withColumn("page_no", F.lit(1)))
    missing = following.join(numbers, [*run, "page_no"], "left_anti")
    stops = numbers.filter(~F.col("goes_on")).select(*run, (F.col("page_no") + 1).alias("page_no"))
    breaks = missing.unionByName(stops).groupBy(*run).agg(F.min("page_no").alias("__break"))
    return (usable.join(breaks, run).filter(F.col("page_no") < F.col("__break"))
            .select("crawl_id", "page_no", "url", "cards", "has_next"))


def card_detail_pairs(counting: DataFrame) -> DataFrame:
    """Each well-formed card of a fetched listing page with the counting row of its
    detail URL in the same crawl, the detail reading, and whether the card's page is
    reachable."""
    good = cards(counting).filter(~F.col("malformed"))
    targets = _detail_columns(counting).select(
        "crawl_id", F.col("url").alias("book_url"), F.col("status").alias("detail_status"),
        F.col("fetched_at").alias("detail_fetched_at"),
        *[F.col(c).alias(f"d_{c}") for c in (
            "category", "product_description", "upc", "product_type", "price_excl_tax",
            "price_incl_tax", "tax", "available_quantity", "no_of_reviews", "malformed")])
    reach = reachable_pages(counting).select("crawl_id", F.col("url").alias("page_url"),
                                             F.lit(True).alias("__reach"))
    paired = (good.join(targets, ["crawl_id", "book_url"], "left")
              .join(reach, ["crawl_id", "page_url"], "left"))
    # Usable: fetched with status 200 and not marked malformed by the detail reading.
    usable = F.coalesce(F.col("detail_status") == 200, F.lit(False)) & ~F.coalesce(
        F.col("d_malformed"), F.lit(False))
    return paired.withColumns({
        "usable": usable,
        "reachable": F.coalesce(F.col("__reach"), F.lit(False)),
    }).drop("__reach")


def records(counting: DataFrame) -> DataFrame:
    """Scraped records: usable cards on reachable pages, joined with their details."""
    return records_by_page(counting).drop("page_url")


def records_by_page(counting: DataFrame) -> DataFrame:
    """``records`` with the ``page_url`` of each card's listing page. A crawl of several hosts
    repeats page numbers; (crawl_id, page_url, card_pos) is unique."""
    pairs = card_detail_pairs(counting).filter(
        F.col("usable") & F.col("reachable") & F.col("d_malformed").isNotNull())
    return pairs.select(
        "crawl_id", "page_no", "card_pos", "title", F.col("price_text").alias("price"),
        F.col("rating_word").alias("rating"), F.col("availability_text").alias("availability"),
        F.col("d_category").alias("category"), "book_url", "book_thumbnail_url",
        F.col("d_product_description").alias("product_description"),
        F.col("d_upc").alias("upc"), F.col("d_product_type").alias("product_type"),
        F.col("d_price_excl_tax").alias("price_excl_tax"),
        F.col("d_price_incl_tax").alias("price_incl_tax"), F.col("d_tax").alias("tax"),
        F.col("d_available_quantity").alias("available_quantity"),
        F.col("d_no_of_reviews").alias("no_of_reviews"), "page_url")


def rejects(counting: DataFrame) -> DataFrame:
    """Malformed cards (kind ``card``) and malformed detail pages (kind ``detail``) of
    fetched pages, each with the page's markup as stored and a reason."""
    bad_cards = cards(counting).filter(F.col("malformed")).select(
        "crawl_id", F.col("page_url").alias("url"), "card_pos", "reason")
    card_pages = counting.select("crawl_id", "url", F.col("rejected_html").alias("html"))
    card_rows = bad_cards.join(card_pages, ["crawl_id", "url"]).select(
        "crawl_id", "url", F.lit("card").alias("kind"), "card_pos", "html", "reason")
    detail_rows = counting.filter((F.col("kind") == "detail") & (F.col("status") == 200)
                                  & F.col("detail.reason").isNotNull()).select(
        "crawl_id", "url", F.lit("detail").alias("kind"), F.lit(None).cast("int").alias("card_pos"),
        F.col("rejected_html").alias("html"), F.col("detail.reason").alias("reason"))
    return card_rows.unionByName(detail_rows)


def missing_fetches(counting: DataFrame) -> DataFrame:
    """URLs that a crawl needs and has not fetched with status 200.

    A crawl needs the detail page of every well-formed card on its reachable pages and, per
    host, the listing page where the run broke off: page 1 if nothing is reachable, else the
    page that the last reachable one links to. ``status`` and ``fetches`` are those of the
    URL's stored fetches, ``cards`` counts the cards linking to it.
    """
    reach = reachable_pages(counting).withColumn("host", url_host("url"))
    on_reach = reach.select("crawl_id", F.col("url").alias("page_url"))
    linked = (cards(counting).filter(~F.col("malformed"))
              .join(on_reach, ["crawl_id", "page_url"], "left_semi")
              .groupBy("crawl_id", F.col("book_url").alias("url"))
              .agg(F.count(F.lit(1)).alias("cards")))
    hosts = (counting.filter(F.col("kind") == "listing")
             .select("crawl_id", url_host("url").alias("host")).distinct())
    last = reach.groupBy("crawl_id", "host").agg(
        F.max(F.struct("page_no", "has_next")).alias("last"))
    next_no = (F.when(F.col("last").isNull(), F.lit(1))
               .when(F.col("last.has_next"), F.col("last.page_no") + 1))
    broken = (hosts.join(last, ["crawl_id", "host"], "left").withColumn("next_no", next_no)
              .filter(F.col("next_no").isNotNull())
              .select("crawl_id", F.format_string("http://%s/catalogue/page-%d.html", "host", "next_no")
                      .alias("url"), F.lit(0).cast("long").alias("cards")))
    needed = linked.union(broken).groupBy("crawl_id", "url").agg(F.sum("cards").alias("cards"))
    stored = counting.select("crawl_id", "url", "status", "fetches")
    return (needed.join(stored, ["crawl_id", "url"], "left")
            .filter(F.col("status").isNull() | (F.col("status") != 200))
            .select("crawl_id", "url", page_kind("url").alias("kind"), "status",
                    F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"), "cards"))
