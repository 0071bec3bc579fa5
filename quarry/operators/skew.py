"""Joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of a table turns one task into a third of the job. ``salted_join`` finds
such hot keys with a partially aggregated count, then joins them separately:
the big side's hot rows are spread over ``buckets`` salt values and the other
side's rows for those keys are copied once per salt, so each hot key is split
over ``buckets`` tasks. Cold keys take the ordinary join path. The hot-key
table holds at most 1/``hot_fraction`` keys, so broadcasting it is bounded no
matter how large the tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 0.001
DEFAULT_BUCKETS = 32


def hot_keys(df: DataFrame, keys: list[str], hot_fraction: float = DEFAULT_HOT_FRACTION,
             min_rows: int = 10_000) -> DataFrame:
    """Keys holding more than ``hot_fraction`` of the rows (and at least ``min_rows`` rows)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    threshold = max(min_rows, int(total * hot_fraction))
    return counts.where(F.col("_n") > threshold).select(*keys)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                buckets: int = DEFAULT_BUCKETS, hot_fraction: float = DEFAULT_HOT_FRACTION,
                min_rows: int = 10_000, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``keys``, splitting hot keys of ``big`` over ``buckets`` tasks.

    Only inner joins are supported: every output row pairs one row of each side,
    so splitting a hot key's ``big`` rows and copying its ``small`` rows keeps
    the result exact. ``hot`` may be given when the hot keys are cheaper to find
    on a source table than on ``big`` itself; it must hold a bounded number of keys.
    """
    if how != "inner":
        raise ValueError("salted_join supports inner joins only")
    hot = F.broadcast(hot if hot is not None else hot_keys(big, keys, hot_fraction, min_rows))
    cold = big.join(hot, keys, "left_anti").join(small.join(hot, keys, "left_anti"), keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))
    big_hot = big.join(hot, keys, "left_semi").withColumn("_salt", salt)
    small_hot = (small.join(hot, keys, "left_semi")
                 .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    warm = big_hot.join(small_hot, keys + ["_salt"]).drop("_salt")
    return cold.unionByName(warm)
