"""Column statistics and closed-form simple regression as table aggregates.

The centred sums Sxx, Syy and Sxy come from Spark's ``regr_*`` aggregates,
which are numerically stable, merge across tasks and skip rows where x or y
is null. One aggregate pass yields every measure; grouping keys (a feature
name after an unpivot, a region) turn the same pass into many regressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import angle_degrees, null_if_zero_div


def centroids(df: DataFrame, class_col: str, cols: list[str]) -> DataFrame:
    """Overall and per-class means of ``cols`` over rows with no null in them.

    ``rollup`` emits the per-class rows and the overall row (class null) from
    one scan; ``grouping`` tells the overall row apart from a null class.
    """
    used = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    out = used.rollup(class_col).agg(
        F.grouping(class_col).alias("_overall"),
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean_{c}") for c in cols])
    return out.select(
        F.when(F.col("_overall") == 1, F.lit(None)).otherwise(F.col(class_col)).cast("int").alias(class_col),
        "n", *[f"mean_{c}" for c in cols])


def centroid_midpoint(df: DataFrame, class_col: str, a, b, cols: list[str],
                      row_filter_cols: list[str] | None = None) -> DataFrame:
    """Midpoint of the class-a and class-b centroids, unweighted by class size."""
    filt = row_filter_cols or cols
    used = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in filt)))
    return used.agg(*[
        ((F.avg(F.when(F.col(class_col) == a, F.col(c))) + F.avg(F.when(F.col(class_col) == b, F.col(c)))) / 2)
        .alias(f"mid_{c}") for c in cols])


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Means of ``cols`` as driver-side scalars (one aggregate row)."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def center_columns(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """Subtract each column's mean, over rows where none of ``cols`` is null."""
    used = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    means = column_means(used, cols)
    return used.select(id_col, *[(F.col(c) - F.lit(means[c])).alias(f"{c}_c") for c in cols])


def column_dot_norm(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, Σxy and the L2 norms of x and y over rows where both are present."""
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return used.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(x) * F.col(y)).alias("dot"),
        F.sqrt(F.sum(F.col(x) * F.col(x))).alias(f"norm_{x}"),
        F.sqrt(F.sum(F.col(y) * F.col(y))).alias(f"norm_{y}"))


def regression_moments(df: DataFrame, x: str, y: str, keys: list[str] | None = None) -> DataFrame:
    """Per group: n, x̄, ȳ, Sxx, Syy, Sxy, Σxy and Σx² over rows with x and y present."""
    xc, yc = F.col(x), F.col(y)
    both = xc.isNotNull() & yc.isNotNull()
    aggs = [
        F.regr_count(yc, xc).alias("n"),
        F.regr_avgx(yc, xc).alias("mean_x"),
        F.regr_avgy(yc, xc).alias("mean_y"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.sum(F.when(both, xc * yc)).alias("sum_xy"),
        F.sum(F.when(both, xc * xc)).alias("sum_xx"),
    ]
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(*aggs)


def regression_measures(m: DataFrame) -> DataFrame:
    """Add every simple-regression measure to a table of moments.

    slope = Sxy/Sxx, intercept = ȳ − slope·x̄, r = Sxy/√(Sxx·Syy),
    angle = arccos(r) in degrees, r2 = r², sst = Syy, ssr = slope·Sxy,
    sse = max(sst − ssr, 0), mse = sse/n, rmse = √mse; also the uncentred
    origin_slope = Σxy/Σx² and origin_offset = ȳ − origin_slope·x̄.
    Zero denominators give null.
    """
    slope = null_if_zero_div(F.col("sxy"), F.col("sxx"))
    r = F.when((F.col("sxx") != 0) & (F.col("syy") != 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    out = (m.withColumn("slope", slope)
           .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
           .withColumn("r", r)
           .withColumn("angle", angle_degrees(F.col("r")))
           .withColumn("r2", F.col("r") * F.col("r"))
           .withColumn("sst", F.col("syy"))
           .withColumn("ssr", F.col("slope") * F.col("sxy"))
           .withColumn("sse", F.when(F.col("sst") - F.col("ssr") < 0, F.lit(0.0))
                       .otherwise(F.col("sst") - F.col("ssr")))
           .withColumn("mse", null_if_zero_div(F.col("sse"), F.col("n").cast("double")))
           .withColumn("rmse", F.sqrt("mse"))
           .withColumn("origin_slope", null_if_zero_div(F.col("sum_xy"), F.col("sum_xx")))
           .withColumn("origin_offset", F.col("mean_y") - F.col("origin_slope") * F.col("mean_x")))
    return out


def simple_regression(df: DataFrame, x: str, y: str, keys: list[str] | None = None) -> DataFrame:
    """Moments plus all measures, per group of ``keys`` (or one row)."""
    return regression_measures(regression_moments(df, x, y, keys))


def regression_per_feature(df: DataFrame, features: list[str], y: str) -> DataFrame:
    """One simple regression of y on each feature, from a single scan.

    The features are unpivoted to (feature, x) beside y and the moments are
    grouped by feature; each feature uses the rows where it and y are present.
    """
    long = df.select(F.col(y).cast("double").alias("_y"), *[F.col(f).cast("double").alias(f) for f in features]) \
        .unpivot("_y", features, "feature", "_x")
    return simple_regression(long, "_x", "_y", ["feature"])


def centred_fit_residuals(df: DataFrame, id_col: str, x: str, y: str) -> DataFrame:
    """Per row with x and y present: fit = b·(x − x̄) and error = (y − ȳ) − fit.

    The slope and means are one aggregate row read back as scalars.
    """
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = simple_regression(used, x, y).select("slope", "mean_x", "mean_y").first()
    b = F.lit(fit["slope"]).cast("double")
    xc = F.col(x) - F.lit(fit["mean_x"])
    yc = F.col(y) - F.lit(fit["mean_y"])
    return used.select(F.col(id_col), F.col(x).alias("x"), F.col(y).alias("y"),
                       (b * xc).alias("fit"), (yc - b * xc).alias("error"))


def anova(m: DataFrame) -> DataFrame:
    """n, sst, ssr, sse, mse (sse divided by n, not n − 2) and rmse; null without a slope."""
    defined = F.col("slope").isNotNull()
    return m.select("n", *[F.when(defined, F.col(c)).alias(c) for c in ["sst", "ssr", "sse", "mse", "rmse"]])


def nonnull_all(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
