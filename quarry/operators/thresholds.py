"""The numeric split of a table that separates two classes best, per feature.

Every distinct value is a candidate, so the answer is exact. Rows are counted
per value first; the running counts over the sorted values are then taken
within range partitions and shifted by the totals of the partitions before
them, so no task sees all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import binary_entropy
from quarry.session import checkpoint_root

TIE = 1e-9


def best_thresholds(rows: DataFrame, features: list[str], positive: Column) -> DataFrame:
    """For each feature the threshold with the largest information gain and the counts on both sides.

    Values up to the threshold are on the low side. Rows with null or NaN in a
    feature don't count for it. Gains within 1e-9 tie, and the smallest
    threshold wins. A feature with fewer than two values has no row.
    """
    checkpoint_root(rows.sparkSession)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    counts = (rows.select(F.coalesce(positive, F.lit(False)).alias("pos"), F.explode(entries).alias("e")).select("pos", "e.*")
              .where("value IS NOT NULL AND NOT isnan(value)")
              .groupBy("feature", "value").agg(F.count("*").alias("n"), F.count_if("pos").alias("p")))
    # Saved once: sorting again could draw other partition bounds.
    ranged = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    # One row per feature and partition: these windows are bounded by the number of partitions.
    whole = Window.partitionBy("feature")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("feature", "part").agg(F.sum("n").alias("part_n"), F.sum("p").alias("part_p")).select(
        "feature", "part", F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("part_p").over(before), F.lit(0)).alias("p_before"),
        F.sum("part_n").over(whole).alias("n_all"), F.sum("part_p").over(whole).alias("p_all"))
    running = Window.partitionBy("feature", "part").orderBy("value")
    sides = (ranged.withColumn("n_run", F.sum("n").over(running)).withColumn("p_run", F.sum("p").over(running))
             .join(F.broadcast(parts), ["feature", "part"])
             .select("feature", F.col("value").alias("threshold"), "n_all", "p_all",
                     (F.col("n_before") + F.col("n_run")).alias("n_low"), (F.col("p_before") + F.col("p_run")).alias("pos_low"))
             .where("n_low < n_all")
             .withColumns({"n_high": F.col("n_all") - F.col("n_low"), "pos_high": F.col("p_all") - F.col("pos_low")}))
    gain = (binary_entropy("n_all", "p_all") - F.col("n_low") / F.col("n_all") * binary_entropy("n_low", "pos_low")
            - F.col("n_high") / F.col("n_all") * binary_entropy("n_high", "pos_high"))
    scored = sides.withColumn("gain", gain)
    most = scored.groupBy("feature").agg(F.max("gain").alias("most"))  # one row per feature
    result = ["threshold", "gain", "n_low", "pos_low", "n_high", "pos_high"]
    return (scored.join(F.broadcast(most), "feature").where(F.col("gain") > F.col("most") - TIE)
            .groupBy("feature").agg(F.min(F.struct(*result)).alias("best")).select("feature", "best.*"))
