"""Jobs over whole crawls: extraction, its rejects and counts, site histories, and
cleaning every crawl as its own batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quire.plans import extract as plan
from quire.session import cut_lineage
from quire.sources.store import write_table
from quire.sources.tables import read_table

log = logging.getLogger("quire.jobs")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_pages")


def _extraction(spark: SparkSession, tables_dir: str) -> plan.Extraction:
    return plan.extract(_pages(spark, tables_dir))


def extract_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped records of every crawl: usable cards on reachable pages with details. Logs
    each crawl's counts of pages, cards, records and rejects."""
    pages = _pages(spark, tables_dir)
    run = plan.extract(pages)
    records = cut_lineage(run.records)
    for crawl in plan.crawl_summary(pages, run.counting, records).toLocalIterator():
        log.info("crawl %(crawl_id)s: %(reachable_pages)d of %(listing_pages)d listing pages "
                 "reachable, %(cards)d cards, %(records)d records, %(rejected_cards)d cards and "
                 "%(rejected_details)d detail pages set aside, %(failed_details)d failed",
                 crawl.asDict())
    return records


def crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: pages, reachable pages, cards, records, rejects and failed fetches."""
    return _extraction(spark, tables_dir).summary


def rejected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed cards and detail pages with the stored markup and a reason."""
    return _extraction(spark, tables_dir).rejects


def quarantine_rejects(spark: SparkSession, tables_dir: str, rejects_path: str) -> DataFrame:
    """Extract and append what could not be read to the rejects table at
    ``rejects_path``; returns the rows written."""
    rejects = _extraction(spark, tables_dir).rejects
    write_table(rejects, rejects_path, mode="append")
    return rejects


def site_crawl_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: crawls over time, records and distinct UPCs seen."""
    pages = _pages(spark, tables_dir)
    return plan.site_history(pages, plan.extract(pages).records)


def catalogue_changes_between_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books added, removed, repriced and kept between consecutive crawls of a site."""
    pages = _pages(spark, tables_dir)
    return plan.catalogue_changes(pages, plan.extract(pages).records)


def clean_all_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawl's records cleaned as a batch of its own, side by side."""
    return plan.clean_by_crawl(_extraction(spark, tables_dir).records)


def check_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl, cleaned records that staging would refuse, with the offending value."""
    return plan.bounds_by_crawl(_extraction(spark, tables_dir).records)


def site_book_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book of a site: first and last listing, gaps, and whether it is still listed."""
    pages = _pages(spark, tables_dir)
    return plan.book_lifecycle(pages, plan.extract(pages).records)


def current_site_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's current catalogue: a book stays until a full crawl no longer lists it."""
    pages = _pages(spark, tables_dir)
    return plan.current_catalogue(pages, plan.extract(pages).counting)
