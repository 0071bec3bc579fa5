"""Heart-study jobs: parse whitespace records, label indexing, seeded split, logistic regression, ROC area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.sources.csv import read_csv_named
from quarry.sources.parquet import save_as_view
from quarry.sources.tables import read_table
from quarry.sources.text import Parsed, parse_whitespace_records

RECORD_FIELDS = [("group", "double"), ("age", "double"), ("label", "double")]
FEATURES = ["group", "age"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chd_lines")


def parse_heart(lines_df: DataFrame) -> Parsed:
    """Three whitespace-separated decimal numbers (NaN and Infinity allowed) per good line."""
    return parse_whitespace_records(lines_df, RECORD_FIELDS, required_numeric=[0, 1, 2], finite=False)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_heart(lines(spark, data_dir)).good


def text_scan_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good heart-study lines as (line_no, group, age, label); the others are saved as ``heart_line_quarantine``."""
    save_as_view(quarantine(spark, data_dir), "heart_line_quarantine")
    return records(spark, data_dir)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with line_no and text."""
    return parse_heart(lines(spark, data_dir)).quarantine


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values indexed 0, 1, … by descending frequency."""
    return models.frequency_index(records(spark, data_dir), "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_train from a seeded md5 hash of the line number (about 70%)."""
    return models.seeded_split(records(spark, data_dir), "line_no").select("line_no", "is_train")


def chd_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, positives and positive share per age group."""
    return (records(spark, data_dir).groupBy("group")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_pos"))
            .withColumn("rate", F.col("n_pos") / F.col("n")))


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression of label on group and age over all good lines."""
    model = models.fit_logistic(records(spark, data_dir), FEATURES, "label")
    return models.model_terms(spark, model, FEATURES)


def _split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.seeded_split(records(spark, data_dir), "line_no")


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on training lines; margin, probability and class for each held-out line."""
    rec = _split_records(spark, data_dir)
    model = models.fit_logistic(rec.where("is_train"), FEATURES, "label")
    return models.logistic_scores(model, rec.where(~F.col("is_train")), FEATURES, ["line_no"], "label") \
        .select("line_no", "label", "margin", "probability", "prediction")


def auc_row(spark: SparkSession, scored: DataFrame, label: str) -> DataFrame:
    """n_pos, n_neg and both ROC areas (hard predictions and probabilities) as one row."""
    # Three passes read the scores; keep the three narrow columns instead of re-parsing the text.
    scored = scored.select(label, "prediction", "probability").persist()
    try:
        n_pos, n_neg = models.class_counts(scored, label)
        if n_pos and n_neg:
            hard = models.roc_auc(scored, label, "prediction")
            soft = models.roc_auc(scored, label, "probability")
        else:
            hard = soft = None
    finally:
        scored.unpersist()
    return spark.createDataFrame([(n_pos, n_neg, hard, soft)],
                                 "n_pos bigint, n_neg bigint, auc_hard double, auc_score double")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area on the held-out lines, from hard predictions and from probabilities."""
    return auc_row(spark, logreg_predict(spark, data_dir), "label")


def chd_logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the label by frequency, split 70/30, fit on group and age, score the holdout.

    Lines that do not parse are saved as ``heart_line_quarantine``.
    """
    save_as_view(quarantine(spark, data_dir), "heart_line_quarantine")
    # The parsed records are read by several passes (index, fit, counts, scoring); keep the
    # narrow numeric table rather than re-parsing the text each time.
    rec = _split_records(spark, data_dir).persist()
    try:
        index = models.frequency_index(rec, "label")
        indexed = models.apply_index(rec, index, "label", "label_index")
        train = indexed.where("is_train")
        test = indexed.where(~F.col("is_train"))
        model = models.fit_logistic(train, FEATURES, "label_index")
        scored = models.logistic_scores(model, test, FEATURES, ["line_no"], "label_index")
        n_train = train.count()
        auc = auc_row(spark, scored, "label_index").first()
    finally:
        rec.unpersist()
    n_test = auc["n_pos"] + auc["n_neg"]
    coef = model.coefficients.toArray()
    return spark.createDataFrame(
        [(float(coef[0]), float(coef[1]), float(model.intercept), n_train, n_test, auc["auc_hard"], auc["auc_score"])],
        "b_group double, b_age double, intercept double, n_train bigint, n_test bigint, "
        "auc_hard double, auc_score double")


def logistic_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Headerless CSV named Group, Age, label; logistic regression of label on Age over every row."""
    df = read_csv_named(spark, csv_dir, ["Group", "Age", "label"])
    typed = df.select(F.col("Age").cast("double").alias("Age"), F.col("label").cast("double").alias("label"))
    model = models.fit_logistic(typed, ["Age"], "label")
    n = typed.where(F.col("Age").isNotNull() & F.col("label").isNotNull()).count()
    return spark.createDataFrame([(float(model.coefficients[0]), float(model.intercept), n)],
                                 "b_age double, intercept double, n bigint")


# --- Reference SQL (DuckDB dialect) over the same tables, used by the tests -----------------------

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$'"
HEART_RECORDS_SQL = f"""
WITH t AS (
  SELECT line_no, line, regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') AS s FROM chd_lines
), p AS (
  SELECT line_no, CASE WHEN line <> '' AND s = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(s, '[ \\t\\n\\x0B\\f\\r]+') END AS a
  FROM t
)
SELECT line_no, CAST(a[1] AS DOUBLE) AS "group", CAST(a[2] AS DOUBLE) AS age, CAST(a[3] AS DOUBLE) AS label
FROM p
WHERE len(a) = 3 AND regexp_matches(a[1], {_NUM}) AND regexp_matches(a[2], {_NUM})
  AND regexp_matches(a[3], {_NUM})
"""

LABEL_INDEX_SQL = f"""
SELECT label, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER) AS "index"
FROM ({HEART_RECORDS_SQL}) GROUP BY label
"""

SEEDED_SPLIT_SQL = f"""
SELECT line_no, (('0x' || substr(md5('5043:' || line_no), 1, 8))::UBIGINT % 100) < 70 AS is_train
FROM ({HEART_RECORDS_SQL})
"""

GROUP_RATES_SQL = f"""
SELECT "group", count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM ({HEART_RECORDS_SQL}) GROUP BY "group"
"""


def csv_records(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The headerless CSV records as typed columns Group int, Age double, label int."""
    df = read_csv_named(spark, csv_dir, ["Group", "Age", "label"])
    return df.select(F.col("Group").cast("int"), F.col("Age").cast("double"), F.col("label").cast("int"))
