"""Read the project's tables from a folder of Parquet files with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in ``tables_dir`` (``name.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so a drifted file fails loudly."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: tuple[str, ...] | None = None
                   ) -> list[str]:
    """Register the tables found in ``tables_dir`` as temporary views under their own
    names, so ad hoc profiling statements can run through ``spark.sql``."""
    registered = []
    for name in names or tuple(TABLES):
        if os.path.exists(table_path(tables_dir, name)) or "://" in tables_dir:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered
