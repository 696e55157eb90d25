"""A table kept as numbered versions, for upserts on plain Parquet.

Parquet has no MERGE, so an upsert writes the merged table as the next version folder
and only then records it in a small manifest table; readers take the newest recorded
version. A run that stops before recording leaves the previous version current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources import store

_MANIFEST = "_versions"
_MANIFEST_SCHEMA = "version int, watermark bigint"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _manifest(self) -> DataFrame | None:
        path = os.path.join(self.root, _MANIFEST)
        if not store.exists(self.spark, path):
            return None
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(path)

    def current(self) -> tuple[DataFrame | None, int | None]:
        """The newest recorded version and its watermark (None, None when empty)."""
        manifest = self._manifest()
        if manifest is None:
            return None, None
        last = manifest.orderBy(F.col("version").desc()).first()
        if last is None:
            return None, None
        data = self.spark.read.parquet(os.path.join(self.root, f"v{last.version}"))
        return data, last.watermark

    def publish(self, df: DataFrame, watermark) -> DataFrame:
        manifest = self._manifest()
        top = manifest.agg(F.max("version")).first()[0] if manifest is not None else None
        version = (top or 0) + 1
        # A run that stopped before recording its version left that folder behind.
        while store.exists(self.spark, os.path.join(self.root, f"v{version}")):
            version += 1
        path = os.path.join(self.root, f"v{version}")
        df.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(version, watermark)], _MANIFEST_SCHEMA).write.mode(
            "append").parquet(os.path.join(self.root, _MANIFEST))
        return self.spark.read.parquet(path)
