"""Contingency counts, binary entropy and information gain from one grouped pass.

Every split question ("gain of head", "gain of color after body") needs counts
of rows and positives for some groupings of the categorical columns. All of
those groupings are computed together with GROUPING SETS: Spark expands each
row once per set and aggregates map-side, so the data is scanned once and only
one small row per (set, value combination) per task reaches the shuffle. The
entropy arithmetic then runs on that tiny node table.

Values are compared as exact text and a null value is a branch of its own
(``grouping_id`` tells a real null from a rolled-up column).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import binary_entropy


@dataclass(frozen=True)
class Split:
    """A split: parent grouping columns and child grouping columns (a superset)."""
    name: str
    parent: tuple[str, ...]
    child: tuple[str, ...]


def _set_id(cols: tuple[str, ...], all_cols: list[str]) -> int:
    """grouping_id of a grouping set: bit i (from the left, most significant) is 1 when column i is absent."""
    gid = 0
    for c in all_cols:
        gid = (gid << 1) | (0 if c in cols else 1)
    return gid


def node_counts(df: DataFrame, positive: Column, sets: list[tuple[str, ...]]) -> DataFrame:
    """Rows n and positives n_pos for every grouping set, with its grouping id ``gid``."""
    all_cols = sorted({c for s in sets for c in s})
    data = df.select(*[F.col(c) for c in all_cols], F.coalesce(positive, F.lit(False)).alias("_pos"))
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if("_pos").alias("n_pos")]
    if all_cols:
        grouped = data.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in all_cols])
        out = grouped.agg(F.grouping_id().alias("gid"), *aggs)
    else:
        out = data.agg(F.lit(0).alias("gid"), *aggs)
    return out


def contingency_counts(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Rows per (feature value, label) for each feature, and per label as feature ``all``.

    The features are unpivoted into (feature, value) next to the label with an
    extra (``all``, null) entry per row, then counted in one aggregation.
    """
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    entries.append(F.struct(F.lit("all").alias("feature"), F.lit(None).cast("string").alias("value")))
    long = df.select(F.col(label).cast("string").alias("label"), F.explode(F.array(*entries)).alias("e"))
    return (long.groupBy(F.col("e.feature").alias("feature"), F.col("e.value").alias("value"), "label")
            .agg(F.count(F.lit(1)).alias("n")))


def label_entropy(df: DataFrame, positive: Column) -> DataFrame:
    """n, n_pos and the binary entropy of the whole table."""
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(positive, F.lit(False))).alias("n_pos"))
    return counts.select("n", "n_pos", binary_entropy("n", "n_pos").alias("entropy"))


def split_gains(df: DataFrame, positive: Column, splits: list[Split]) -> DataFrame:
    """entropy_before, entropy_after and gain for each split, all weights over every row.

    before = Σ over parent groups (n_g/n)·H_g, after = the same over child groups.
    """
    sets = []
    for s in splits:
        for cols in (s.parent, s.child):
            if cols not in sets:
                sets.append(cols)
    all_cols = sorted({c for s in sets for c in s})
    nodes = node_counts(df, positive, sets).select(
        "gid", "n", "n_pos", binary_entropy("n", "n_pos").alias("h"))
    # Each node row feeds every split whose parent or child set it is.
    roles = []
    for s in splits:
        roles.append(F.struct(F.lit(_set_id(s.parent, all_cols)).alias("gid"), F.lit(s.name).alias("split"),
                              F.lit("before").alias("role")))
        roles.append(F.struct(F.lit(_set_id(s.child, all_cols)).alias("gid"), F.lit(s.name).alias("split"),
                              F.lit("after").alias("role")))
    total_gid = _set_id((), all_cols)
    roles.append(F.struct(F.lit(total_gid).alias("gid"), F.lit(None).cast("string").alias("split"),
                          F.lit("total").alias("role")))
    assigned = (nodes.withColumn("r", F.explode(F.array(*roles)))
                .where(F.col("r.gid") == F.col("gid"))
                .select(F.col("r.split").alias("split"), F.col("r.role").alias("role"), "n", "n_pos", "h"))
    # Every split's parent groups cover all rows, so Σn over "before" rows is the total.
    sums = (assigned.where(F.col("role") != "total").groupBy("split")
            .agg(F.sum(F.when(F.col("role") == "before", F.col("n") * F.col("h"))).alias("wb"),
                 F.sum(F.when(F.col("role") == "after", F.col("n") * F.col("h"))).alias("wa"),
                 F.sum(F.when(F.col("role") == "before", F.col("n"))).alias("n")))
    before = F.when(F.col("n") > 0, F.col("wb") / F.col("n")).otherwise(F.lit(0.0))
    after = F.when(F.col("n") > 0, F.col("wa") / F.col("n")).otherwise(F.lit(0.0))
    return sums.select("split", before.alias("entropy_before"), after.alias("entropy_after"),
                       (before - after).alias("gain"))


def segment_entropy(df: DataFrame, segment: str, positive: Column) -> DataFrame:
    """Size, weight (share of all rows) and entropy for each segment value, null included."""
    counts = (df.groupBy(segment)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.coalesce(positive, F.lit(False))).alias("n_pos")))
    # The total is one scalar; reading it back avoids a join with a one-row table.
    total = df.count()
    return counts.select(
        segment, "n", "n_pos",
        (F.col("n") / F.lit(total if total else None)).cast("double").alias("weight"),
        binary_entropy("n", "n_pos").alias("entropy"))


def information_gain(df: DataFrame, segment: str, positive: Column) -> DataFrame:
    """Parent entropy, weighted child entropy and gain of splitting on one column; zeros for an empty table."""
    g = split_gains(df, positive, [Split(segment, (), (segment,))])
    return g.agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("entropy_before", "entropy_after", "gain")])


def gains_per_feature(df: DataFrame, features: list[str], positive: Column) -> DataFrame:
    """Gain of each feature against the label, one row per feature."""
    g = split_gains(df, positive, [Split(f, (), (f,)) for f in features])
    return g.select(F.col("split").alias("feature"), "entropy_before", "entropy_after", "gain")


def nested_gains(df: DataFrame, first: str, seconds: list[str], positive: Column) -> DataFrame:
    """Extra gain of each second feature after splitting on ``first``."""
    g = split_gains(df, positive, [Split(s, (first,), (first, s)) for s in seconds])
    return g.select(F.col("split").alias("second"), "entropy_before", "entropy_after", "gain")
