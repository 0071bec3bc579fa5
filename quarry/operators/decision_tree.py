"""A decision tree on categorical features, grown a level at a time.

Rows are counted once per combination of feature values. Each level then needs
one grouped count over these combinations for all its nodes together, so the
work per level doesn't depend on the number of nodes or rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import binary_entropy
from quarry.session import checkpoint_root

LEAST_GAIN = 1e-9


def grow_tree(rows: DataFrame, features: list[str], positive: Column) -> DataFrame:
    """One row per node: ``path``, ``n``, ``n_pos``, ``split_on``, ``gain`` and whether positives are half or more.

    A node splits on the unused feature with the largest information gain, if
    that exceeds 1e-9. Gains that close to the largest tie with it, and the
    alphabetically first feature wins. Each value gets a child; null is a value.
    ``path`` lists the splits from the root, which an empty table has as well.
    """
    checkpoint_root(rows.sparkSession)
    start = F.array().cast("array<string>")
    cells = rows.groupBy(*[F.col(f).cast("string").alias(f) for f in features]).agg(
        F.count("*").alias("n"), F.count_if(F.coalesce(positive, F.lit(False))).alias("n_pos")).withColumn(
        "steps", start).checkpoint()
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "n_pos")]
    nodes = cells.agg(*sums).withColumn("steps", start)
    levels = []
    for _ in range(len(features) + 1):
        splits = _best_splits(cells, nodes, features)
        grown = nodes.join(splits, "steps", "left").checkpoint()
        levels.append(grown)
        value = reduce(lambda other, f: F.when(F.col("split_on") == f, F.col(f)).otherwise(other), features, F.lit(None).cast("string"))
        step = F.when(value.isNull(), F.concat("split_on", F.lit(" is null"))).otherwise(F.concat("split_on", F.lit("="), value))
        cells = cells.join(grown.where("split_on IS NOT NULL").select("steps", "split_on"), "steps").withColumn(
            "steps", F.array_append("steps", step)).drop("split_on").checkpoint()
        nodes = cells.groupBy("steps").agg(*sums)
        if cells.isEmpty():
            break
    return reduce(DataFrame.unionByName, levels).select(
        F.array_join("steps", "/").alias("path"), "n", "n_pos", "split_on", "gain", (2 * F.col("n_pos") >= F.col("n")).alias("positive"))


def _best_splits(cells: DataFrame, nodes: DataFrame, features: list[str]) -> DataFrame:
    """``steps``, ``split_on`` and ``gain`` of the nodes that are worth splitting."""
    used = lambda f: F.exists("steps", lambda step: step.startswith(f"{f}=") | (step == f"{f} is null"))
    choices = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), used(f).alias("used")) for f in features])
    children = (cells.select("steps", "n", "n_pos", F.explode(choices).alias("choice")).where("NOT choice.used")
                .groupBy("steps", "choice.feature", "choice.value").agg(F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos")))
    after = children.groupBy("steps", "feature").agg(F.sum(F.col("n") * binary_entropy("n", "n_pos")).alias("after"))
    gains = after.join(nodes, "steps").select("steps", F.struct("feature", (
        binary_entropy("n", "n_pos") - F.col("after") / F.col("n")).alias("gain")).alias("split"))
    listed = gains.groupBy("steps").agg(F.max("split.gain").alias("most"), F.collect_list("split").alias("splits"))
    first = F.array_min(F.filter("splits", lambda split: split["gain"] > F.col("most") - LEAST_GAIN))
    return listed.where(F.col("most") > LEAST_GAIN).select("steps", first["feature"].alias("split_on"), first["gain"].alias("gain"))
