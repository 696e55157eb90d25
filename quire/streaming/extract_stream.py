"""Extract scraped records continuously while fetched pages arrive.

Pages are read as a stream of appended rows (any order, any batching, late retries
included). Each micro-batch:

1. reads the new fetches (the same reading pass as the batch extraction, on the new
   rows only) and puts them beside the last readings of the crawls they belong to;
2. keeps the latest reading of each URL and derives reachability and records from them;
3. writes those crawls' readings, records and rejects under a new version, then records
   the version per crawl. Readers take, per crawl, the latest recorded version.

So a batch costs as much as the crawls it touches are large, however many batches came
before. A late fetch that wins the latest-fetch rule replaces what the earlier one gave, a
late failure removes the records it invalidates, and a late success adds them. Nothing is
overwritten, and repeating a micro-batch writes the same rows again, which the choice of the
latest reading and the per-key read collapse, so the stream's checkpoint plus
``foreachBatch`` give exactly-once results across restarts. ``compact`` copies the current
versions to a new folder, where the stream can carry on without the older ones.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quire.operators import pages as ops
from quire.schemas import CATALOG_PAGES, CRAWL_RECORDS
from quire.sources import store

READINGS, RECORDS, REJECTS, VERSIONS = "readings", "records", "rejects", "crawl_versions"
STORED_RECORDS = StructType([*CRAWL_RECORDS.fields, StructField("page_url", StringType()),
                             StructField("version", LongType())])
STORED_REJECTS = ("crawl_id long, url string, kind string, card_pos int, html string, "
                  "reason string, version long")
#: The listing page's URL and card_pos name a record of a crawl. Records stored without the URL
#: are told apart by their page number and book.
KEY = ["crawl_id", "page_url", "card_pos", "page_no", "book_url"]


def _path(root: str, name: str) -> str:
    return os.path.join(root, name)


def _current(spark: SparkSession, root: str, name: str, crawls: list[int] | None = None) -> DataFrame | None:
    """Rows of a table in each crawl's latest recorded version; None if there are none yet."""
    if not store.exists(spark, _path(root, VERSIONS)) or not store.exists(spark, _path(root, name)):
        return None
    versions = (spark.read.parquet(_path(root, VERSIONS)).groupBy("crawl_id")
                .agg(F.max("version").alias("version")))
    schema = {RECORDS: STORED_RECORDS, REJECTS: STORED_REJECTS}.get(name)
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(_path(root, name))
    if crawls is not None:  # naming crawls and versions lets the scan skip the folders of all others
        versions = versions.filter(F.col("crawl_id").isin(crawls))
        found = [row.version for row in versions.select("version").distinct().collect()]
        rows = rows.filter(F.col("crawl_id").isin(crawls) & F.col("version").isin(found))
    return rows.join(versions, ["crawl_id", "version"], "left_semi")


def apply_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of stored fetches into the record table under ``root``.

    A stream's session turns adaptive execution off, as state needs fixed partitions. This stream
    keeps none, and with it on, partitions follow the size of the batch."""
    conf, setting = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        _fold(root, batch, batch_id)
    finally:
        conf.set(setting, before)


def _fold(root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    version = F.lit(batch_id).cast("long").alias("version")
    crawls = [row.crawl_id for row in batch.select("crawl_id").distinct().collect()]
    readings = ops.read_fetches(batch)
    earlier = _current(spark, root, READINGS, crawls)
    if earlier is not None:
        readings = readings.unionByName(earlier.select(*readings.columns))
    latest = ops.latest_readings(readings)
    _write(latest.select("*", version), root, READINGS)
    # Records and rejects are derived from the readings as stored, not from the pages again.
    stored = StructType([*latest.schema.fields, StructField("version", LongType())])
    written = spark.read.schema(stored).parquet(_path(root, READINGS)).filter(F.col("version") == batch_id)
    counting = ops.counting_pages_from_readings(written)
    records = ops.records_by_page(counting).select(*CRAWL_RECORDS.fieldNames(), "page_url")
    _write(records.select("*", version), root, RECORDS)
    _write(ops.rejects(counting).select("*", version), root, REJECTS)
    spark.createDataFrame([(crawl, batch_id) for crawl in crawls], "crawl_id long, version long").write.mode(
        "append").parquet(_path(root, VERSIONS))


def _write(rows: DataFrame, root: str, name: str) -> None:
    """Append to a table by crawl and version. Rebalanced, a crawl's rows lie in few tasks, a large
    crawl's in several; without it each task would write a file for every crawl."""
    rows.hint("rebalance", "crawl_id").write.mode("append").partitionBy("crawl_id", "version").parquet(
        _path(root, name))


def compact(spark: SparkSession, root: str, new_root: str) -> None:
    """Copy each crawl's current version to ``new_root``. A stream stopped before and started again
    with the same checkpoint and the new folder carries on from there; ``root`` stays as it is."""
    for name in (READINGS, RECORDS, REJECTS):
        rows = _current(spark, root, name)
        if rows is not None:
            rows.write.mode("errorifexists").partitionBy("crawl_id", "version").parquet(_path(new_root, name))
    (spark.read.parquet(_path(root, VERSIONS)).groupBy("crawl_id").agg(F.max("version").alias("version"))
     .write.mode("errorifexists").parquet(_path(new_root, VERSIONS)))


def start(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in ``source_dir``."""
    stream = (spark.readStream.schema(CATALOG_PAGES)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(partial(apply_batch, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The record table: per crawl, the records of its latest recorded version."""
    current = _current(spark, root, RECORDS)
    if current is None:
        return spark.createDataFrame([], CRAWL_RECORDS)
    return current.dropDuplicates(KEY).select(
        *[F.col(f.name).cast(f.dataType) for f in CRAWL_RECORDS.fields])


def current_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Pages and cards set aside, as of each crawl's latest recorded version."""
    return _current(spark, root, REJECTS).dropDuplicates(["crawl_id", "url", "kind", "card_pos"]).drop("version")
