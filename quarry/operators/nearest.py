"""Exact nearest neighbours between two large tables, without comparing all pairs.

Points fall into cubic cells, and a query looks at its own cell and the ones
around it. Whatever it finds closer than one cell width is final, because
everything outside is further away. Queries that found too little try again
with cells twice as wide, so dense regions are settled with small cells and
only remote queries ever look far.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.neighbors import euclidean
from quarry.session import checkpoint_root

FEW_QUERIES = 1_000
SAFETY = 1 - 1e-9  # rounding may move a point on a cell's edge into the next cell


def finite_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows whose features are all finite numbers."""
    number = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return df.where(reduce(lambda a, b: a & b, map(number, features)))


def nearest(queries: DataFrame, train: DataFrame, features: list[str], k: int, tie: str, keep: list[str],
            few_queries: int = FEW_QUERIES) -> DataFrame:
    """The ``k`` rows of ``train`` nearest to each different point of ``queries``, by distance, then ``tie``.

    Returns the features of the query point, ``rank``, ``distance``, and the
    columns ``tie`` and ``keep`` of the neighbour. Features must be finite.
    Repeated rows of ``train`` are separate neighbours; with fewer than ``k``
    rows all are returned. Once no more than ``few_queries`` points remain (or
    ``k``), they are sent to all tasks and compared with every row; so are the
    rows of a ``train`` of that size.
    """
    few_queries = max(few_queries, k)
    checkpoint_root(queries.sparkSession)
    # Of equal points only the first k can be neighbours, so one crowded spot costs k rows.
    spot = Window.partitionBy(*features).orderBy(tie)
    points = (train.select(*features, tie, *keep).withColumn("place", F.row_number().over(spot)).where(F.col("place") <= k)
              .select(*[F.col(f).cast("double").alias(f"t_{f}") for f in features], tie, *keep).checkpoint())
    # Zero is added as -0.0 and 0.0 are the same place.
    open_queries = queries.select(*[(F.col(f).cast("double") + 0.0).alias(f) for f in features]).distinct().checkpoint()
    distance = euclidean([F.col(f) for f in features], [F.col(f"t_{f}") for f in features])
    best = Window.partitionBy(*features).orderBy("distance", tie)

    def ranked(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("distance", distance).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            *features, "rank", "distance", tie, *keep)

    if points.count() <= few_queries:
        return ranked(open_queries.join(F.broadcast(points)))
    width = _first_width(points, [f"t_{f}" for f in features], k)
    found = []
    while open_queries.count() > few_queries:
        cell = lambda c, width=width: F.floor(F.col(c) / width)
        steps = F.array(*[F.struct(*[F.lit(step).alias(f) for f, step in zip(features, move, strict=True)])
                          for move in product((-1, 0, 1), repeat=len(features))])
        looking = open_queries.withColumn("step", F.explode(steps)).select(
            *features, *[(cell(f) + F.col("step")[f]).alias(f"c_{f}") for f in features])
        placed = points.select("*", *[cell(f"t_{f}").alias(f"c_{f}") for f in features])
        near = ranked(looking.join(placed, [f"c_{f}" for f in features])).checkpoint()
        settled = near.where((F.col("rank") == k) & (F.col("distance") < width * SAFETY)).select(*features)
        found.append(near.join(settled, features, "left_semi"))
        open_queries = open_queries.join(settled, features, "left_anti").checkpoint()
        width *= 2
    found.append(ranked(points.join(F.broadcast(open_queries))))
    return reduce(DataFrame.unionByName, found)


def _first_width(points: DataFrame, features: list[str], k: int) -> float:
    """A cell width at which cells in the bulk of the points hold about ``k`` of them. It affects speed only."""
    quartiles = [F.percentile_approx(f, [0.25, 0.75], 1000).alias(f) for f in features]
    row = points.agg(F.count("*").alias("n"), *quartiles).first()
    if not row["n"]:
        return 1.0
    spans = [row[f][1] - row[f][0] for f in features if row[f][1] > row[f][0]]
    volume = reduce(lambda a, b: a * b, spans, 1.0)
    return max((volume * k / (row["n"] / 2 ** len(spans))) ** (1 / len(spans)) if spans else 1.0, 1e-9)


def majority(labels: Column) -> Column:
    """The most frequent of the collected ``labels``, on a tie the smallest."""
    votes = F.transform(F.array_distinct(labels), lambda label: F.struct(
        (-F.size(F.filter(labels, lambda other: other == label))).alias("votes"), label.alias("label")))
    return F.array_min(votes)["label"]


def holdout_accuracy(rows: DataFrame, is_train: Column, features: list[str], k: int, tie: str, label: str) -> DataFrame:
    """Let the ``k`` nearest training rows vote on each other row: ``n_train``, ``n_test``, ``n_correct``, ``accuracy``.

    Rows without finite features are left out. Without test rows ``accuracy``
    is null; without training rows no prediction is correct.
    """
    checkpoint_root(rows.sparkSession)
    sides = finite_rows(rows, features).select(*features, tie, label, is_train.alias("is_train")).checkpoint()
    test = sides.where("NOT is_train").select(*[(F.col(f).cast("double") + 0.0).alias(f) for f in features], label)
    voted = nearest(test, sides.where("is_train"), features, k, tie, [label]).groupBy(*features).agg(
        majority(F.collect_list(label)).alias("prediction"))
    correct = test.groupBy(*features, label).count().join(voted, features).where(F.col(label) == F.col("prediction"))
    sums = sides.agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"))
    return sums.join(F.broadcast(correct.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_correct")))).select(
        "n_train", "n_test", "n_correct", F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"))
