"""Global ordering with dense 1-based positions, computed without a single-task window.

``row_number() OVER (ORDER BY …)`` with no partition sends every row to one
task. Here the rows are range-partitioned and sorted by Spark, each row takes
``monotonically_increasing_id`` (partition index in the high bits, offset in the
low 33 bits), per-partition row counts give each partition's starting offset,
and the position is offset + local index. The count table has one row per
partition, so broadcasting it is bounded by the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order`` (which must be a total order) and add 1-based ``name``.

    Make ``order`` total by ending it with a unique key; otherwise tied rows may
    take different positions on a rerun.
    """
    checkpoint_root(df.sparkSession)
    # Numbering and counting must see the same partitions, so the sorted rows are saved once.
    ordered = df.orderBy(*order).withColumn("_qid", F.monotonically_increasing_id()).checkpoint()
    ordered = (ordered.withColumn("_qpart", F.shiftright("_qid", _LOW_BITS))
               .withColumn("_qlocal", F.col("_qid").bitwiseAND(F.lit(_LOW_MASK))))
    counts = ordered.groupBy("_qpart").agg(F.count(F.lit(1)).alias("_qn"))
    # One row per non-empty partition: a window over it is bounded by the partition count.
    offsets = counts.select(
        "_qpart",
        (F.sum("_qn").over(Window.orderBy("_qpart").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_qoff"))
    out = (ordered.join(F.broadcast(offsets), "_qpart")
           .withColumn(name, (F.coalesce(F.col("_qoff"), F.lit(0)) + F.col("_qlocal") + 1).cast("bigint"))
           .drop("_qid", "_qpart", "_qlocal", "_qoff"))
    return out
