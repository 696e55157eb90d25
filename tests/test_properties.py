"""Laws of the operators: dedup is idempotent, imputation keeps known values, no
violation survives repair, dense ids do not depend on partitioning, reloading adds no
lookup members."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators import cleaning as ops
from quire.operators import warehouse as wh
from quire.operators.keys import assign_dense_ids
from quire.schemas import MONEY_COLUMNS, RECORD_FIELDS
from quire.sources.tables import read_table


def test_dedup_twice_keeps_single_copies(spark, odd_dir):
    scraped = read_table(spark, odd_dir, "scraped_books")
    kept = ops.dedup_records(scraped).select("page_no", "card_pos", *RECORD_FIELDS)
    again = ops.dedup_records(kept)
    assert again.filter(F.col("copies") != 1).count() == 0
    assert again.count() == kept.count()


def test_imputation_keeps_known_values(spark, odd_dir):
    scraped = read_table(spark, odd_dir, "scraped_books")
    titled = ops.drop_untitled(ops.normalize_prices(ops.dedup_records(scraped).drop("copies")))
    filled = ops.impute_category_means(titled)
    joined = titled.alias("a").join(filled.alias("b"), ["page_no", "card_pos"])
    for c in MONEY_COLUMNS:
        changed = joined.filter(F.col(f"a.{c}").isNotNull()
                                & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")))
        assert changed.count() == 0, c
        lost = joined.filter(F.col(f"a.{c}").isNotNull() & F.col(f"b.{c}").isNull())
        assert lost.count() == 0, c


def test_no_violation_survives_repair(spark, odd_dir):
    cleaned = ops.clean_records(read_table(spark, odd_dir, "scraped_books"))
    flagged = ops.flag_price_violations(cleaned)
    assert flagged.filter("list_violation").count() == 0
    # The net repair sets excl = incl - tax exactly, so the net check holds afterwards.
    assert flagged.filter("net_violation").count() == 0


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select(
        (F.col("id") % 97).cast("int").alias("page_no"), (F.col("id") / 97).cast("int").alias("card_pos"))
    a = assign_dense_ids(rows.repartition(7), ["page_no", "card_pos"], 10, partitions=3)
    b = assign_dense_ids(rows.repartition(2), ["page_no", "card_pos"], 10, partitions=11)
    got_a = sorted(tuple(r) for r in a.collect())
    assert got_a == sorted(tuple(r) for r in b.collect())
    ids = [r[2] for r in sorted(got_a)]
    assert ids == list(range(11, 5011))


def test_reloading_adds_no_lookup_members(spark, sf01):
    staged = read_table(spark, sf01, "raw_books")
    lookups = {t: read_table(spark, sf01, t) for t in
               ("category_info", "product_type", "rating_info", "availability_info")}
    first = wh.new_members_by_dimension(staged, lookups)
    after = {t: lookups[t].unionByName(first[t].select(*lookups[t].columns)) for t in lookups}
    second = wh.new_members_by_dimension(staged, after)
    assert all(second[t].count() == 0 for t in second)
    assert sum(first[t].count() for t in first) > 0
