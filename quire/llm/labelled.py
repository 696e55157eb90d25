"""A bounded sample of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled doc_ids outside the held-out fifth, drawn by a hash of the id
    so that reruns agree: ``doc_id`` and ``quality`` (0 or 1). Rows with a null are left out; of
    repeated doc_ids the highest label counts."""
    return (labels.where("doc_id is not null and quality is not null").where(~held_out())
            .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
