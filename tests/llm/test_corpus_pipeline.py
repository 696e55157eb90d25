"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from quire.session import cut_lineage


def test_stages_keep_the_columns_and_encode_all(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, sf001)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "token_ids"] and out.count() > 0
    assert out.where("size(token_ids) = 0 and trim(text) <> ''").count() == 0


def test_repeated_rows_and_ids_keep_one_of_each_text(spark):
    """Made-up texts: a stored twice, and an id that names both a copy of a and another text."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (3, a), (3, b), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(1, a), (3, b), (None, c)]


def test_stages_carry_any_extra_column_and_odd_texts(spark, sf001, scratch):
    """Columns named as working columns come through unchanged; null and blank texts and an empty
    table crash no stage. Labels are the given ones, texts partly made up."""
    extra = ["_bytes", "_lines", "_kept", "_removed", "_name", "_pass", "_passes", "_row"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n "), (None, "a b")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    docs = docs.withColumns({name: F.concat(F.lit(name), F.coalesce("doc_id", F.lit(0))) for name in extra})
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = cut_lineage(stage(spark, rows, sf001))
            assert rows.columns[:len(docs.columns)] == docs.columns
            wrong = " or ".join(f"{name} <> concat('{name}', coalesce(doc_id, 0))" for name in extra)
            assert rows.where(wrong).count() == 0
