"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots. Slot ``i`` stands at the ``i``-th point of the golden-ratio
sequence, and the cumulative weights of the sources map that point to a source, so every
stretch of the mix holds each source close to its weight. The documents of a source, in a
fixed shuffled order and repeated as often as its target asks, are cut into blocks of equally
many words; the ``k``-th slot of the source takes its ``k``-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.arrow import spare_names
from quire.session import cut_lineage

#: Fraction of the golden ratio in units of 2**-64; multiples of it wrap around evenly.
GOLDEN = 0x9E3779B97F4A7C15
#: Slots, or shuffled documents, of a source are added up in this many ranges side by side.
SLOTS_A_RANGE, SHUFFLE_RANGES = 16_384, 4_096


def share_targets(sizes: Sequence[int], weights: Sequence[float], repeats: int = 3) -> list[float]:
    """Share the sum of all sizes by weight; no target exceeds ``repeats`` times its size, and
    what is above is shared again among the others."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def mixing_schedule(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3,
                    slot_words: int = 1024, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan a mix as large as all documents together.

    Needs ``doc_id``, ``source`` and ``text``. Sources in code point order, a null source last,
    take the weights in turn. Returns two tables:

    * the sizes, one row per input row: ``row``, ``doc_id``, ``size`` in words (0 for a null or
      blank text), ``source_size`` and ``target`` of its source;
    * the schedule: ``slot``, ``row``, ``doc_id``, ``pass`` (0 for the first time the document
      is taken), ``first_word`` and ``words``.

    Only one row per source reaches the driver. A source without words has the target 0. The
    order depends on doc_ids alone, so reruns agree; repeated rows take places side by side.
    """
    sizes = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
        .alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("place")))
    sources = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda s: (s["source"] is None, s["source"] or ""))
    targets = share_targets([s["size"] for s in sources],
                            [weights[i % len(weights)] for i in range(len(sources))], repeats)
    spark = docs.sparkSession
    slots = cut_lineage(_slots(spark, targets, slot_words))
    counts = dict(slots.groupBy("number").count().collect())
    plan = spark.createDataFrame(
        [(s["source"], i, s["size"], t, int(t), max(1, -(-int(t) // max(1, counts.get(i, 0)))))
         for i, (s, t) in enumerate(zip(sources, targets, strict=True))],
        "source string, number int, source_size long, target double, takes long, width long")
    known = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).drop("source")
    return (known.select("row", "doc_id", "size", "source_size", "target"),
            _blocks(known.where("size > 0 and takes > 0"), repeats)
            .join(slots, ["number", "block"])
            .select("slot", "row", "doc_id", "pass", "first_word", "words"))


def _slots(spark, targets: list[float], slot_words: int) -> DataFrame:
    """``slot``, the ``number`` of its source, and the ``block`` of the source that it takes."""
    total = sum(targets)
    count = int(-(-total // slot_words))
    edges = np.cumsum(targets) / total if total else np.ones(len(targets))
    edges = np.minimum(edges * 2.0**64, 2.0**64 - 2048).astype(np.uint64)
    last = max([i for i, target in enumerate(targets) if target > 0], default=0)

    def choose(batches):
        for batch in batches:
            slot = batch.column(0).to_numpy()
            point = slot.astype(np.uint64) * np.uint64(GOLDEN)
            number = np.minimum(np.searchsorted(edges, point, side="right"), last)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32())],
                                             names=["slot", "number"])

    chosen = spark.range(count).withColumnRenamed("id", "slot").mapInArrow(
        choose, "slot long, number int")
    # A source too small for a slot of its own by weight gets one after all others.
    present = {r["number"] for r in chosen.select("number").distinct().collect()}
    late = [(count + i, n) for i, n in enumerate(
        n for n, target in enumerate(targets) if target >= 1 and n not in present)]
    chosen = chosen.union(spark.createDataFrame(late, "slot long, number int"))
    ranged = chosen.withColumn("part", F.floor(F.col("slot") / SLOTS_A_RANGE))
    return _running_total(ranged, ["number"], "part", ["slot"], F.lit(1), "block").drop("part")


def _blocks(docs: DataFrame, repeats: int) -> DataFrame:
    """Cut each source's shuffled, repeated documents into blocks of ``width`` words."""
    placed = _running_total(docs.withColumn("part", F.expr(
        f"pmod(shiftright(place, 40), {1 << 24}) div {(1 << 24) // SHUFFLE_RANGES}")),
        ["number"], "part", ["place", "row"], F.col("size"), "offset")
    begin = F.col("pass") * F.col("source_size") + F.col("offset")
    taken = (placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .withColumn("begin", begin).where("begin < takes")
             .withColumn("end", F.least(F.col("begin") + F.col("size"), "takes"))
             .withColumn("block", F.explode(F.expr("sequence(begin div width, (end - 1) div width)"))))
    start = F.greatest("begin", F.col("block") * F.col("width"))
    stop = F.least("end", (F.col("block") + 1) * F.col("width"))
    return taken.select("number", "block", "row", "doc_id", "pass",
                        (start - F.col("begin")).alias("first_word"), (stop - start).alias("words"))


def _running_total(df: DataFrame, group: list[str], part: str, order: list[str], value,
                   name: str) -> DataFrame:
    """Add the total of ``value`` over the rows before each in its group. ``part`` splits the
    order into ranges that are added up side by side, so a large group is not one task."""
    df = df.withColumn("_value", value)
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = (df.groupBy(*group, part).agg(F.sum("_value").alias("_held"))
             .withColumn("_base", F.coalesce(F.sum("_held").over(before), F.lit(0))).drop("_held"))
    inside = (Window.partitionBy(*group, part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(bases, [*group, part])
            .withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_value", "_base"))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (the words the mix takes
    of the document, repeats counted), one row per input row."""
    sizes, schedule = mixing_schedule(docs, **options)
    taken = schedule.groupBy("row").agg(F.sum("words").alias("taken"))
    return (sizes.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns: one row for each pass that takes a
    document, whole even where the target ends within it. Rows that share a doc_id are repeated
    alike; rows without doc_id are told apart by source and text."""
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("source", "text"))
    name = F.struct(F.col("doc_id").alias("id"), unnamed.alias("unnamed"))
    _, schedule = mixing_schedule(docs.withColumn("doc_id", name), **options)
    key, last, turn = spare_names(docs, "_name", "_passes", "_pass")
    times = schedule.groupBy(F.col("doc_id").alias(key)).agg(F.max("pass").alias(last))
    return (docs.withColumn(key, name).join(times, key)
            .withColumn(turn, F.explode(F.sequence(F.lit(0), F.col(last)))).select(*docs.columns))
