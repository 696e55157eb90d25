"""Remove lines that stand on many sites.

A HyperLogLog sketch per distinct line, merged by aggregation, estimates on how many sites the
line stands. Where the estimate is near the threshold, the sites are counted exactly. A line
at or above the threshold stays where it comes first and goes everywhere else, so no text is
lost from the corpus even where whole documents are copied across sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrow import spare_names
from quire.session import cut_lineage

#: Estimates within this share of the threshold are checked; the sketches err by 2% at most
#: one time in three.
NEAR = 0.2
SKETCH_BITS = 12
#: The rows of a line are joined in this many slices.
SLICES = 32
SLICED_LINE = ["line", "check", "slice"]


def remove_boilerplate(docs: DataFrame, min_sites: int = 4, site: str = "source") -> DataFrame:
    """Drop repeats of lines found on at least ``min_sites`` different sites. Lines on fewer
    sites stay everywhere; the default leaves those that two or three sites share.

    Needs ``doc_id``, ``text`` and the ``site`` column; all rows and columns are returned, with
    the shortened ``text``, ``n_lines`` (lines before) and ``n_removed`` added or replaced.
    Lines are compared without surrounding blanks; blank lines never count. A null site is a
    site of its own. Of equal lines the one with the smallest (doc_id, line number) stays;
    repeated rows are treated alike. Rows without doc_id count towards the spread but keep
    their text. A null text stays null.
    """
    lines = cut_lineage(_lines(docs, site))
    spread = cut_lineage(lines.groupBy("line", "check").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "place"))).alias("first"))
        .where(F.col("sites") > min_sites * (1 - NEAR)))
    near = spread.where(F.col("sites") < min_sites * (1 + NEAR))
    exact = (lines.join(_every_slice(near.select("line", "check")), SLICED_LINE, "left_semi")
             .groupBy("line", "check").agg(F.countDistinct("site").alias("counted"))
             .where(F.col("counted") >= min_sites).select("line", "check"))
    wide = (spread.where(F.col("sites") >= min_sites * (1 + NEAR))
            .union(near.join(exact, ["line", "check"], "left_semi")))
    removed, split, kept = spare_names(docs, "_removed", "_lines", "_kept")
    repeats = (lines.join(_every_slice(wide), SLICED_LINE)
               .where(F.struct("doc_id", "place") > F.col("first"))
               .groupBy("doc_id").agg(F.collect_set("place").alias(removed)))
    parted = (docs.join(repeats, "doc_id", "left").withColumn(split, F.split("text", "\n"))
              .withColumn(kept, F.array_except(F.sequence(F.lit(0), F.size(split) - 1), removed)))
    shortened = F.when(F.col(removed).isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n"))
    counts = {"n_lines": F.coalesce(F.size(split), F.lit(0)),
              "n_removed": F.coalesce(F.size(split) - F.size(kept), F.lit(0))}
    return (parted.withColumns({"text": shortened, **counts})
            .select(*[c for c in docs.columns if c not in counts], *counts))


def _every_slice(found: DataFrame) -> DataFrame:
    """Lines repeated for each slice of their rows, so that a very common one meets its rows in many
    tasks."""
    return found.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line with a character: its document, place, site and 96 bits of hashes."""
    line = F.trim(F.col("content"), F.lit(" \t\r"))
    return (docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("place", "content"))
            .withColumn("content", line).where("content <> ''")
            .select("doc_id", "site", "place", F.xxhash64("content").alias("line"),
                    F.hash("content").alias("check"),
                    F.pmod(F.hash("doc_id", "place"), F.lit(SLICES)).alias("slice")))
