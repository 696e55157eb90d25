"""The continuous extraction job: start it over a folder pages arrive in, read its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quire.streaming import extract_stream


def start_page_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                      continuous: bool = False, files_per_batch: int = 1) -> StreamingQuery:
    """Fold the fetches arriving in ``source_dir`` into the record table under ``root``.

    By default it processes what has arrived and stops (a scheduled run); with
    ``continuous`` it keeps polling. Restarting with the same ``checkpoint`` resumes.
    """
    return extract_stream.start(spark, source_dir, root, checkpoint, files_per_batch,
                                available_now=not continuous)


def compact_page_stream(spark: SparkSession, root: str, new_root: str) -> None:
    """Copy the stream's tables without outdated versions, between two runs of the stream; start
    it with ``new_root`` and the same checkpoint from then on."""
    extract_stream.compact(spark, root, new_root)


def stream_extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The record table the stream keeps: per crawl, its latest recorded records."""
    return extract_stream.current_records(spark, root)


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Cards and detail pages the stream set aside, as of each crawl's latest version."""
    return extract_stream.current_rejects(spark, root)
