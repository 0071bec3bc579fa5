"""Items that share baskets, such as products on the same invoices.

A basket of k items makes k² pairs, so a few huge baskets could outweigh all
others. Baskets are cut into parts of bounded size: a small basket pairs its
items within one row, and of a large one each two parts meet in a row of their
own, which is dealt to any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

PART_ITEMS = 256


def shared_baskets(contents: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """Pairs of items that share a basket: ``item`` < ``other`` and ``together``, the number of these baskets.

    ``contents`` has ``basket`` and ``item``, each combination once and never null.
    """
    parts = contents.groupBy("basket").agg(F.ceil(F.count("*") / part_items).cast("int").alias("parts"))
    dealt = contents.join(parts, "basket").groupBy(
        "basket", "parts", F.pmod(F.xxhash64("item"), F.col("parts")).alias("part")).agg(F.collect_list("item").alias("items"))
    small = dealt.where("parts = 1").select(F.col("items").alias("left"), F.col("items").alias("right"), F.lit(True).alias("same"))
    large = dealt.where("parts > 1")
    met = (large.select("basket", "part", F.col("items").alias("left"))
           .join(large.select("basket", F.col("part").alias("other_part"), F.col("items").alias("right")), "basket")
           .where("part <= other_part").repartition("basket", "part", "other_part")
           .select("left", "right", F.expr("part = other_part").alias("same")))
    pairs = (small.unionByName(met).select("right", "same", F.explode("left").alias("one"))
             .select("one", "same", F.explode("right").alias("two")).where("NOT same OR one < two"))
    return pairs.groupBy(F.least("one", "two").alias("item"), F.greatest("one", "two").alias("other")).agg(
        F.count("*").alias("together"))


def closest_items(contents: DataFrame, k: int, part_items: int = PART_ITEMS) -> DataFrame:
    """For each item the ``k`` others whose baskets overlap most with its own, ``rank`` 1 first.

    ``overlap`` is the number of baskets that hold both over those that hold
    either. Ties go to the smaller item. Items that are always alone are left out.
    """
    checkpoint_root(contents.sparkSession)
    contents = contents.where("basket IS NOT NULL AND item IS NOT NULL").select("basket", "item").distinct().checkpoint()
    counts = contents.groupBy("item").agg(F.count("*").alias("n"))
    pairs = (shared_baskets(contents, part_items).join(counts, "item")
             .join(counts.select(F.col("item").alias("other"), F.col("n").alias("other_n")), "other")
             .withColumn("overlap", F.col("together") / (F.col("n") + F.col("other_n") - F.col("together"))))
    ends = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    both = pairs.select("together", "overlap", F.explode(ends).alias("pair")).select("pair.*", "together", "overlap")
    order = Window.partitionBy("item").orderBy(F.desc("overlap"), "other")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item", "rank", "other", "together", "overlap")
