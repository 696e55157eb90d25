"""The warehouse store: each table is a Parquet folder under one root folder.

Tables are created with their fixed schema when absent and only ever appended to (no
table is altered or emptied).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.schemas import TABLES, WAREHOUSE_TABLES


def store_path(root: str, table: str) -> str:
    return os.path.join(root, table)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder with data or a schema marker exists at ``path``."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.mode(mode).parquet(path)


def read_store_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(store_path(root, table))


def create_if_absent(spark: SparkSession, root: str, table: str) -> bool:
    """Create ``table`` empty with its schema unless it exists; True when created."""
    path = store_path(root, table)
    if exists(spark, path):
        return False
    spark.createDataFrame([], TABLES[table]).write.mode("errorifexists").parquet(path)
    return True


def create_warehouse(spark: SparkSession, root: str) -> dict[str, bool]:
    """Create the staging table and the six star-schema tables where absent."""
    return {t: create_if_absent(spark, root, t) for t in WAREHOUSE_TABLES}


def append(df: DataFrame, root: str, table: str) -> None:
    """Append rows in the table's column order and types."""
    schema = TABLES[table]
    ordered = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    ordered.write.mode("append").parquet(store_path(root, table))
