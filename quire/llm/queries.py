"""One function per text job over the tables of a folder. Each reads its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (boilerplate_lines, contamination, curve_search, mixing, pair_bpe,
                       quality_model, quality_rules)
from quire.llm import near_duplicates as copies
from quire.llm import page_text, token_counts, token_files
from quire.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 85% alike."""
    return copies.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    return pair_bpe.round_trip_digests(_table(spark, folder, "documents"),
                                       _tokenizer("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those over a 512-token context."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     _tokenizer("byte_bpe_50k.json"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder, read them back, and return
    each document's place in the token stream with a checksum of its ids."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"),
                                  _tokenizer("word_bpe_49k.json"), path)
    return token_files.token_checksums(spark, path)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = quality_model.train_quality_model(docs, _table(spark, folder, "labels"))
    return quality_model.score_quality(docs, model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(_table(spark, folder, "documents"))


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it shares with many sources."""
    return boilerplate_lines.remove_boilerplate(_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of base and learned rules."""
    judged, _ = quality_rules.apply_quality_rules(_table(spark, folder, "documents"),
                                                  _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return curve_search.nearest(_table(spark, folder, "embeddings"), query_every=20)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored page."""
    return page_text.extract_main_text(_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and a
    checksum of those items' ids."""
    found = contamination.find_passages(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"), width=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
