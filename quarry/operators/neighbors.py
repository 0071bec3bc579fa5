"""Nearest-neighbour and similarity operators between a query table and a training table.

Every query row is compared with every training row, so the work is
|queries| × |training|. The query side is small by design (a list of
prospects); its row count is checked before it is broadcast, and a query
table over the bound is cut into bounded chunks whose results are unioned,
so no broadcast ever grows with the data and no pair is dropped. The training
side is never shuffled for the pairing.

Per-query top-k uses ``row_number() <= k`` over a per-query window, which Spark
plans as WindowGroupLimit: each task keeps only its k best rows per query
before the shuffle, so a query's group never holds the whole training table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import angle_degrees

# Largest query table broadcast in one piece.
MAX_BROADCAST_QUERIES = 50_000


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null among ``cols``."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def pair_with_queries(train: DataFrame, queries: DataFrame, query_key: str,
                      max_broadcast: int = MAX_BROADCAST_QUERIES) -> DataFrame:
    """All (training row, query row) pairs, broadcasting the query side in bounded chunks.

    Column names of the two sides must not clash.
    """
    n = queries.count()
    if n <= max_broadcast:
        return train.join(F.broadcast(queries), how="inner")
    # Hash chunks aim at half the bound, so their random spread stays far below it.
    chunks = -(-2 * n // max_broadcast)
    parts = []
    for i in range(chunks):
        piece = queries.where(F.pmod(F.xxhash64(F.col(query_key)), F.lit(chunks)) == i)
        parts.append(train.join(F.broadcast(piece), how="inner"))
    return reduce(DataFrame.unionByName, parts)


def euclidean(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(reduce(lambda x, y: x + y, [(x - y) * (x - y) for x, y in zip(a, b, strict=True)]))


def dot(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x + y, [x * y for x, y in zip(a, b, strict=True)])


def norm(a: list[Column]) -> Column:
    return F.sqrt(dot(a, a))


def _sides(holders: DataFrame, prospects: DataFrame, features: list[str],
           holder_cols: list[str], prospect_key: str) -> DataFrame:
    h = complete_rows(holders, features).select(
        *holder_cols, *[F.col(f).cast("double").alias(f"h_{f}") for f in features])
    p = complete_rows(prospects, features).select(
        F.col(prospect_key), *[F.col(f).cast("double").alias(f"p_{f}") for f in features])
    return pair_with_queries(h, p, prospect_key)


def distance_pairs(holders: DataFrame, prospects: DataFrame, features: list[str],
                   prospect_key: str = "prospect_id", holder_key: str = "holder_id",
                   label: str = "label") -> DataFrame:
    """prospect, holder, label and Euclidean distance for every complete pair."""
    pairs = _sides(holders, prospects, features, [holder_key, label], prospect_key)
    d = euclidean([F.col(f"p_{f}") for f in features], [F.col(f"h_{f}") for f in features])
    return pairs.select(prospect_key, holder_key, label, d.alias("distance"))


def cosine_pairs(holders: DataFrame, prospects: DataFrame, features: list[str],
                 prospect_key: str = "prospect_id", holder_key: str = "holder_id") -> DataFrame:
    """Dot product, norms, cosine and angle in degrees for every complete pair."""
    pairs = _sides(holders, prospects, features, [holder_key], prospect_key)
    pv = [F.col(f"p_{f}") for f in features]
    hv = [F.col(f"h_{f}") for f in features]
    out = pairs.select(prospect_key, holder_key, dot(pv, hv).alias("dot"),
                       norm(pv).alias("norm_p"), norm(hv).alias("norm_h"))
    cos = F.when((F.col("norm_p") != 0) & (F.col("norm_h") != 0),
                 F.col("dot") / (F.col("norm_p") * F.col("norm_h")))
    return out.withColumn("cosine", cos).withColumn("angle", angle_degrees(F.col("cosine")))


def k_nearest(distances: DataFrame, k: int, prospect_key: str = "prospect_id",
              holder_key: str = "holder_id") -> DataFrame:
    """The k nearest holder rows per prospect, ranked by distance then holder id."""
    w = Window.partitionBy(prospect_key).orderBy(F.col("distance").asc(), F.col(holder_key).asc())
    return (distances.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(prospect_key, "rank", holder_key, "label", "distance"))


def majority_vote(neighbours: DataFrame, prospect_key: str = "prospect_id", label: str = "label") -> DataFrame:
    """Most frequent label among each prospect's neighbours; a tie goes to the smaller label."""
    votes = neighbours.groupBy(prospect_key, label).agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy(prospect_key).agg(
        F.min(F.struct((-F.col("votes")).alias("neg"), F.col(label).alias("label"))).alias("b"))
    return best.select(prospect_key, F.col("b.label").alias("label"), (-F.col("b.neg")).alias("votes"))


def inverse_square_weight(distance: Column) -> Column:
    """1/d² for d > 0; 0 for an exact match, which therefore drops out of any vote."""
    return F.when(distance > 0, F.lit(1.0) / (distance * distance)).otherwise(F.lit(0.0))


def inverse_distance_weights(distances: DataFrame, prospect_key: str = "prospect_id") -> DataFrame:
    """Weight 1/d², each prospect's total weight and every pair's share of it.

    Totals are one row per prospect from a partial aggregation; Spark picks how
    they join back by their size.
    """
    weighted = distances.withColumn("weight", inverse_square_weight(F.col("distance")))
    totals = weighted.groupBy(prospect_key).agg(F.sum("weight").alias("total"))
    share = F.when(F.col("total") != 0, F.col("weight") / F.col("total"))
    return (weighted.join(totals, prospect_key)
            .select(prospect_key, "holder_id", "label", "distance", "weight", "total", share.alias("share")))


def weighted_vote(distances: DataFrame, prospects: DataFrame, prospect_key: str = "prospect_id",
                  label: str = "label") -> DataFrame:
    """Per prospect: share of inverse-square weight held by label 1 and by label 0, and the vote.

    A tie predicts 1. A prospect with no usable weight (for example one with a
    null feature) gets null shares and predicts 1.
    """
    w = inverse_square_weight(F.col("distance"))
    sums = distances.groupBy(prospect_key).agg(
        F.sum(w).alias("total"),
        F.sum(F.when(F.col(label) == 1, w).otherwise(F.lit(0.0))).alias("yes"),
        F.sum(F.when(F.col(label) == 0, w).otherwise(F.lit(0.0))).alias("no"))
    out = prospects.select(prospect_key).join(sums, prospect_key, "left")
    share_yes = F.when(F.col("total") > 0, F.col("yes") / F.col("total"))
    share_no = F.when(F.col("total") > 0, F.col("no") / F.col("total"))
    pred = F.when(share_yes.isNull() | (share_yes >= share_no), F.lit(1)).otherwise(F.lit(0))
    return out.select(prospect_key, share_yes.alias("share_yes"), share_no.alias("share_no"),
                      pred.cast("int").alias("prediction"))
