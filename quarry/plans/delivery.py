"""Parcel-delivery jobs: parse text records, simple regression of delivery time on parcels, holdout scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models, stats
from quarry.operators.models import seeded_split
from quarry.operators.ordering import with_global_position
from quarry.sources.parquet import save_as_view
from quarry.sources.tables import read_table
from quarry.sources.text import Parsed, parse_comma_records, parse_whitespace_records, read_text_lines

# Fields of a delivery record, in order.
RECORD_FIELDS = [("region", "string"), ("parcels", "double"), ("truck_age", "double"), ("delivery_time", "double")]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_lines")


def parse_delivery(lines_df: DataFrame) -> Parsed:
    """Four whitespace-separated fields; parcels and delivery_time must be finite numbers."""
    return parse_whitespace_records(lines_df, RECORD_FIELDS, required_numeric=[1, 3], finite=True)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_delivery(lines(spark, data_dir)).good


def _moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.simple_regression(records(spark, data_dir), "parcels", "delivery_time")


def correlation_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of delivery time with parcels, the angle in degrees and r²."""
    return _moments(spark, data_dir).select("n", "r", "angle", "r2")


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope and intercept of delivery time on parcels."""
    return _moments(spark, data_dir).select("n", "slope", "intercept")


def ols_through_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred slope Σxy/Σx² and the offset ȳ − slope·x̄."""
    return _moments(spark, data_dir).select("n", "origin_slope", "origin_offset")


def ols_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """SST, SSR, SSE, MSE (over n) and RMSE of the simple regression."""
    return stats.anova(_moments(spark, data_dir))


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per good record: centred fitted value and error."""
    return stats.centred_fit_residuals(records(spark, data_dir), "line_no", "parcels", "delivery_time")


def ols_fit_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """One simple regression per region (exact text)."""
    m = stats.simple_regression(records(spark, data_dir), "parcels", "delivery_time", ["region"])
    r2 = F.when((F.col("sxx") != 0) & (F.col("syy") != 0),
                F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return m.select("region", "n", "slope", "intercept", r2.alias("r2"))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines ordered by text (code points), then line number, with 1-based positions.

    Spark compares strings by UTF-8 bytes, which orders exactly as code points.
    """
    df = lines(spark, data_dir).select("line_no", "line")
    return with_global_position(df, [F.col("line").asc(), F.col("line_no").asc()], "pos") \
        .select("pos", "line_no", "line")


def fit_on_training(rec: DataFrame) -> tuple[float | None, float | None]:
    """Slope and intercept fitted on the training rows (driver-side scalars)."""
    row = stats.simple_regression(rec.where("is_train"), "parcels", "delivery_time") \
        .select("slope", "intercept").first()
    return row["slope"], row["intercept"]


def delivery_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit delivery time on parcels on a seeded 70% split and score the held-out 30%.

    The fitted slope and intercept are saved as ``delivery_time_fit``, lines that
    do not parse as ``delivery_line_quarantine``.
    """
    parsed = parse_delivery(lines(spark, data_dir))
    save_as_view(parsed.quarantine, "delivery_line_quarantine")
    rec = seeded_split(parsed.good, "line_no")
    slope, intercept = fit_on_training(rec)
    save_as_view(spark.createDataFrame([(slope, intercept)], "slope double, intercept double"), "delivery_time_fit")
    pred = F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col("parcels")
    return (rec.where(~F.col("is_train"))
            .select("line_no", "parcels", "delivery_time", pred.alias("prediction"))
            .withColumn("residual", F.col("delivery_time") - F.col("prediction")))


def linreg_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same 70/30 holdout fitted with MLlib's linear regression and scored with ``transform``.

    Equal to ``delivery_time_holdout`` up to rounding; it shows the model-object
    path (fit on the training split, transform the held-out split).
    """
    rec = seeded_split(records(spark, data_dir), "line_no")
    model = models.fit_linear(rec.where("is_train"), ["parcels"], "delivery_time")
    test = models.assemble_features(rec.where(~F.col("is_train")), ["parcels"])
    return (model.transform(test)
            .select("line_no", "parcels", "delivery_time", "prediction")
            .withColumn("residual", F.col("delivery_time") - F.col("prediction")))


def holdout_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slope and intercept behind the holdout scores, as a one-row table."""
    slope, intercept = fit_on_training(seeded_split(records(spark, data_dir), "line_no"))
    return spark.createDataFrame([(slope, intercept)], "slope double, intercept double")


# Comma records of the report: x = second field, y = third field.
COMMA_FIELDS = [("region", "string"), ("x", "double"), ("y", "double"), None]


def regression_report_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Simple regression of the third comma field on the second, with every fit measure.

    Records that do not have four fields with numeric second and third fields
    are set aside (see ``comma_records``).
    """
    good = comma_records(spark, path).good
    m = stats.simple_regression(good, "x", "y")
    return m.select("n", "slope", "intercept", "r", "angle", "r2", "sst", "ssr", "sse", "mse", "rmse")


def comma_records(spark: SparkSession, path: str) -> Parsed:
    return parse_comma_records(read_text_lines(spark, path), COMMA_FIELDS, required_numeric=[1, 2],
                               finite=True, id_cols=["file"])


# --- Reference SQL (DuckDB dialect) over the same tables, used by the tests -----------------------

# Java-style split on whitespace runs: trailing separators dropped, a blank line gives no pieces.
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
DELIVERY_RECORDS_SQL = f"""
WITH t AS (
  SELECT line_no, line, regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') AS s FROM delivery_lines
), p AS (
  SELECT line_no, CASE WHEN line <> '' AND s = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(s, '[ \\t\\n\\x0B\\f\\r]+') END AS a
  FROM t
)
SELECT line_no, a[1] AS region, CAST(a[2] AS DOUBLE) AS parcels, TRY_CAST(a[3] AS DOUBLE) AS truck_age,
       CAST(a[4] AS DOUBLE) AS delivery_time
FROM p
WHERE len(a) = 4 AND regexp_matches(a[2], {_NUM}) AND regexp_matches(a[4], {_NUM})
"""

DELIVERY_MOMENTS_SQL = f"""
SELECT regr_count(delivery_time, parcels) AS n, regr_avgx(delivery_time, parcels) AS mx,
       regr_avgy(delivery_time, parcels) AS my, regr_sxx(delivery_time, parcels) AS sxx,
       regr_syy(delivery_time, parcels) AS syy, regr_sxy(delivery_time, parcels) AS sxy,
       sum(parcels * delivery_time) AS sxy0, sum(parcels * parcels) AS sxx0
FROM ({DELIVERY_RECORDS_SQL})
"""

CORRELATION_ANGLE_SQL = f"""
SELECT CAST(n AS BIGINT) AS n, r, degrees(acos(CASE WHEN r > 1 THEN 1 WHEN r < -1 THEN -1 ELSE r END)) AS angle,
       r * r AS r2
FROM (SELECT *, CASE WHEN sxx <> 0 AND syy <> 0 THEN sxy / sqrt(sxx * syy) END AS r FROM ({DELIVERY_MOMENTS_SQL}))
"""

SLOPE_INTERCEPT_SQL = f"""
SELECT CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept
FROM (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope FROM ({DELIVERY_MOMENTS_SQL}))
"""

ORIGIN_SLOPE_SQL = f"""
SELECT CAST(n AS BIGINT) AS n, b0 AS origin_slope, my - b0 * mx AS origin_offset
FROM (SELECT *, CASE WHEN sxx0 <> 0 THEN sxy0 / sxx0 END AS b0 FROM ({DELIVERY_MOMENTS_SQL}))
"""

ANOVA_SQL = f"""
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN b IS NOT NULL THEN syy END AS sst, b * sxy AS ssr, greatest(syy - b * sxy, 0) AS sse,
       greatest(syy - b * sxy, 0) / n AS mse, sqrt(greatest(syy - b * sxy, 0) / n) AS rmse
FROM (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS b FROM ({DELIVERY_MOMENTS_SQL}))
"""

CENTRED_RESIDUALS_SQL = f"""
WITH r AS ({DELIVERY_RECORDS_SQL}),
     f AS (SELECT regr_sxy(delivery_time, parcels) / regr_sxx(delivery_time, parcels) AS b,
                  avg(parcels) AS mx, avg(delivery_time) AS my FROM r)
SELECT line_no, parcels AS x, delivery_time AS y, b * (parcels - mx) AS fit,
       (delivery_time - my) - b * (parcels - mx) AS error
FROM r, f
"""

REGRESSION_PER_REGION_SQL = f"""
SELECT region, regr_count(delivery_time, parcels) AS n,
       CASE WHEN regr_sxx(delivery_time, parcels) <> 0
            THEN regr_sxy(delivery_time, parcels) / regr_sxx(delivery_time, parcels) END AS slope,
       regr_avgy(delivery_time, parcels) - slope * regr_avgx(delivery_time, parcels) AS intercept,
       CASE WHEN regr_sxx(delivery_time, parcels) <> 0 AND regr_syy(delivery_time, parcels) <> 0
            THEN regr_sxy(delivery_time, parcels) ^ 2
                 / (regr_sxx(delivery_time, parcels) * regr_syy(delivery_time, parcels)) END AS r2
FROM ({DELIVERY_RECORDS_SQL})
GROUP BY region
"""

SORTED_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line COLLATE "binary", line_no) AS pos, line_no, line FROM delivery_lines
"""

HOLDOUT_SCORES_SQL = f"""
WITH r AS (
  SELECT *, (('0x' || substr(md5('5043:' || line_no), 1, 8))::UBIGINT % 100) < 70 AS is_train
  FROM ({DELIVERY_RECORDS_SQL})
), f AS (
  SELECT regr_slope(delivery_time, parcels) AS b, regr_intercept(delivery_time, parcels) AS a
  FROM r WHERE is_train
)
SELECT line_no, parcels, delivery_time, a + b * parcels AS prediction, delivery_time - (a + b * parcels) AS residual
FROM r, f WHERE NOT is_train
"""
