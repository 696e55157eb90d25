"""From raw documents to an encoded training corpus.

Each stage takes the documents that the one before kept and returns those it keeps, with the
columns of ``documents``; the last returns the encoded mix. ``run`` writes every stage as
Parquet into the shared checkpoint folder and reads it again for the next, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import boilerplate_lines, mixing, near_duplicates, pair_bpe, quality_model
from quire.llm.arrow import spare_names
from quire.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_model.train_quality_model(docs, labels)
    return quality_model.keep_good(docs, model)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of lines that stand on many sources."""
    shorter = boilerplate_lines.remove_boilerplate(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one of smallest doc_id, in one row.

    Rows are told apart by doc_id and text, so a text stays whose doc_id also names a copy.
    """
    (row,) = spare_names(docs, "_row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(
        keyed.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(row), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = (groups.join(keyed.select(row, "doc_id").distinct(), row)
            .groupBy("component_id").agg(first.alias("first")).select(f"first.{row}"))
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return pair_bpe.encode_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
