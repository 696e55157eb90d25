"""Dense serial ids that do not depend on how the data is split.

A global ``row_number()`` without a partition key pulls every row into one task. Here the
rows are range-partitioned on the order key instead, each partition is sorted, and each
row's position inside its partition is combined with the row counts of the partitions
before it. The partition counts form a table with one row per partition, so broadcasting
it is bounded by the partition count, not by the data.

The range-partitioned rows are checkpointed once, so the partition layout that the counts
describe is the one the ids are computed on, even when executors are lost and recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage

_PID = "__quire_pid"
_POS = "__quire_pos"
_OFFSET = "__quire_offset"


def assign_dense_ids(df: DataFrame, order: list[str | Column], start: Column | int = 0,
                     id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based rank in ``order``.

    ``order`` must be a total order (unique per row); ``start`` may be a literal or a
    column of a one-row DataFrame already joined in (for example ``max(id)`` of a table).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET))
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(id_col, (start_col + F.col(_OFFSET) + within + F.lit(1)).cast("long"))
            .drop(_PID, _POS, _OFFSET))


def max_id(table: DataFrame, id_col: str = "id") -> Column:
    """The largest id of ``table`` (0 when empty), read once, as a literal.

    Reading it eagerly fixes the ids at planning time, so appending to ``table``
    afterwards cannot shift ids of rows computed from it.
    """
    top = table.agg(F.max(id_col)).first()[0]
    return F.lit(int(top or 0)).cast("long")


def continue_ids(df: DataFrame, existing: DataFrame, order: list[str | Column],
                 id_col: str = "id") -> DataFrame:
    """Dense ids for ``df`` continuing after the largest id of ``existing``."""
    return assign_dense_ids(df, order, max_id(existing), id_col=id_col)
