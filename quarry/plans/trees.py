"""Tree-sample jobs: centroids, column statistics, per-feature and multiple regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.operators import stats
from quarry.sources.csv import read_csv_inferred
from quarry.sources.parquet import write_parquet
from quarry.sources.tables import read_table
from quarry.session import work_dir

MEASURES = ["x1", "x2", "x3", "y"]
FEATURES = ["x1", "x2", "x3", "treetype"]
TARGET = "y"


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_samples")


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of x1, x2, x3 and y overall and per category."""
    return stats.centroids(samples(spark, data_dir), "category", MEASURES)


def centroid_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midpoint of the category 1 and category 0 centroids of x1, x2, x3."""
    return stats.centroid_midpoint(samples(spark, data_dir), "category", 1, 0, ["x1", "x2", "x3"],
                                   row_filter_cols=MEASURES)


def center_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1 and y minus their means, per sample."""
    return stats.center_columns(samples(spark, data_dir), "sample_id", ["x1", "y"])


def column_dot_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σ x1·y and the norms of x1 and y."""
    return stats.column_dot_norm(samples(spark, data_dir), "x1", "y")


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of category 1, all columns."""
    return samples(spark, data_dir).where(F.col("category") == 1)


def ols_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """One simple regression of y on each feature."""
    m = stats.regression_per_feature(samples(spark, data_dir), FEATURES, TARGET)
    return m.select("feature", "n", "slope", "intercept", "r", "angle", "r2", "sst", "ssr", "sse",
                    "rmse", "origin_slope", "origin_offset")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """[x1, x2, x3, treetype] as one array per sample, with y as label."""
    return models.features_as_array(samples(spark, data_dir), FEATURES, ["sample_id"], TARGET)


def usable(df: DataFrame) -> DataFrame:
    return df.where(stats.nonnull_all(FEATURES + [TARGET]))


def _fit(df: DataFrame):
    return models.fit_linear(usable(df), FEATURES, TARGET)


def linreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiple-regression estimates of y on the four features, one row per term."""
    return models.model_terms(spark, _fit(samples(spark, data_dir)), FEATURES)


def scored(df: DataFrame, model) -> DataFrame:
    pred = F.lit(float(model.intercept))
    for f, c in zip(FEATURES, model.coefficients.toArray(), strict=True):
        pred = pred + F.lit(float(c)) * F.col(f)
    return (usable(df).select("sample_id", F.col(TARGET).alias("y"), pred.alias("prediction"))
            .withColumn("residual", F.col("y") - F.col("prediction")))


def linreg_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable sample: y, prediction and residual of the multiple regression."""
    df = samples(spark, data_dir)
    return scored(df, _fit(df))


def fit_metrics(res: DataFrame) -> DataFrame:
    """n, rmse, mse, r2 and unsigned √r2 from scored rows, in one aggregate."""
    m = res.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("residual") ** 2).alias("sse"),
                F.var_pop("y").alias("vy"))
    sst = F.col("vy") * F.col("n")
    r2 = F.when(sst != 0, F.lit(1.0) - F.col("sse") / sst)
    return m.select("n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                    (F.col("sse") / F.col("n")).alias("mse"), r2.alias("r2"),
                    F.sqrt(r2).alias("sqrt_r2"), "sse")


def linreg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE, MSE, R² and √R² of the multiple regression."""
    return fit_metrics(linreg_residuals(spark, data_dir)).select("n", "rmse", "mse", "r2", "sqrt_r2")


def multiple_regression_report(spark: SparkSession, df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Fit y on the features, write scored samples as a table and return estimates with fit metrics."""
    model = _fit(df)
    res = scored(df, model)
    out = out_dir or work_dir(spark, "tree-residuals") + "/table"
    write_parquet(res, out)
    metrics = fit_metrics(spark.read.parquet(out))
    coef = model.coefficients.toArray()
    return metrics.select(
        *[F.lit(float(c)).alias(f"b_{f}") for f, c in zip(FEATURES, coef, strict=True)],
        F.lit(float(model.intercept)).alias("intercept"),
        "n", "mse", "rmse", "r2", "sqrt_r2")


def regression_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read tree samples from header CSV with inferred types and report the multiple regression."""
    df, _ = read_csv_inferred(spark, csv_dir)
    typed = df.select(F.col("sample_id").cast("bigint"), *[F.col(c).cast("double") for c in FEATURES],
                      F.col(TARGET).cast("double"))
    return multiple_regression_report(spark, typed, out_dir)


# --- Reference SQL (DuckDB dialect) over the same tables, used by the tests -----------------------

_COMPLETE = "x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND y IS NOT NULL"

CENTROIDS_SQL = f"""
SELECT CASE WHEN grouping(category) = 1 THEN NULL ELSE category END AS category,
       count(*) AS n, avg(x1) AS mean_x1, avg(x2) AS mean_x2, avg(x3) AS mean_x3, avg(y) AS mean_y
FROM tree_samples WHERE {_COMPLETE}
GROUP BY GROUPING SETS ((category), ())
"""

CENTROID_MIDPOINT_SQL = f"""
SELECT (avg(x1) FILTER (WHERE category = 1) + avg(x1) FILTER (WHERE category = 0)) / 2 AS mid_x1,
       (avg(x2) FILTER (WHERE category = 1) + avg(x2) FILTER (WHERE category = 0)) / 2 AS mid_x2,
       (avg(x3) FILTER (WHERE category = 1) + avg(x3) FILTER (WHERE category = 0)) / 2 AS mid_x3
FROM tree_samples WHERE {_COMPLETE}
"""

CENTERED_COLUMNS_SQL = """
SELECT sample_id, x1 - avg(x1) OVER () AS x1_c, y - avg(y) OVER () AS y_c
FROM tree_samples WHERE x1 IS NOT NULL AND y IS NOT NULL
"""

DOT_AND_NORMS_SQL = """
SELECT count(*) AS n, sum(x1 * y) AS dot, sqrt(sum(x1 * x1)) AS norm_x1, sqrt(sum(y * y)) AS norm_y
FROM tree_samples WHERE x1 IS NOT NULL AND y IS NOT NULL
"""

CATEGORY_ONE_SQL = "SELECT * FROM tree_samples WHERE category = 1"

REGRESSION_PER_FEATURE_SQL = """
WITH long AS (
  SELECT feature, x, y FROM tree_samples
  UNPIVOT (x FOR feature IN (x1, x2, x3, treetype))
), m AS (
  SELECT feature, regr_count(y, x) AS n, regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
         sum(x * y) FILTER (WHERE y IS NOT NULL) AS sxy0, sum(x * x) FILTER (WHERE y IS NOT NULL) AS sxx0
  FROM long GROUP BY feature
), f AS (
  SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope,
         CASE WHEN sxx <> 0 AND syy <> 0 THEN sxy / sqrt(sxx * syy) END AS r,
         CASE WHEN sxx0 <> 0 THEN sxy0 / sxx0 END AS origin_slope
  FROM m
)
SELECT feature, CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept, r,
       degrees(acos(CASE WHEN r > 1 THEN 1 WHEN r < -1 THEN -1 ELSE r END)) AS angle, r * r AS r2,
       syy AS sst, slope * sxy AS ssr, greatest(syy - slope * sxy, 0) AS sse,
       sqrt(greatest(syy - slope * sxy, 0) / n) AS rmse,
       origin_slope, my - origin_slope * mx AS origin_offset
FROM f
"""

ASSEMBLED_FEATURES_SQL = """
SELECT sample_id, [x1, x2, x3, treetype] AS features, y
FROM tree_samples
WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND treetype IS NOT NULL
"""
