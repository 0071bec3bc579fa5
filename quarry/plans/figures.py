"""Stick-figure and card-holder jobs: contingency counts, entropy and information gain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import entropy
from quarry.operators.decision_tree import grow_tree
from quarry.operators.entropy import Split
from quarry.sources.tables import read_table
from quarry.sources.text import Parsed, parse_comma_records, read_text_lines

FEATURES = ["head", "body", "color"]


def positive():
    """Label ``Y`` is the positive class."""
    return F.col("label") == "Y"


def figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "figures")


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures per (feature value, label) for head, body and color, plus per label."""
    return entropy.contingency_counts(figures(spark, data_dir), FEATURES, "label")


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary entropy of the label (Y positive)."""
    return entropy.label_entropy(figures(spark, data_dir), positive())


def information_gain_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of head, body and color against the label."""
    return entropy.gains_per_feature(figures(spark, data_dir), FEATURES, positive())


def information_gain_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra gain of head, and of color, after splitting on body."""
    return entropy.nested_gains(figures(spark, data_dir), "body", ["head", "color"], positive())


def figure_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nodes of a tree that predicts the label from head, body and color."""
    return grow_tree(figures(spark, data_dir), FEATURES, positive()).select(
        "path", "n", "n_pos", "split_on", "gain", F.when(F.col("positive"), "Y").otherwise("N").alias("prediction"))


REPORT_SPLITS = [
    Split("head", (), ("head",)),
    Split("body", (), ("body",)),
    Split("color", (), ("color",)),
    Split("head after body", ("body",), ("body", "head")),
    Split("color after body", ("body",), ("body", "color")),
]


def gain_report(df: DataFrame) -> DataFrame:
    """All five splits of the figure report from one grouped pass."""
    return entropy.split_gains(df, positive(), REPORT_SPLITS)


def comma_figures(spark: SparkSession, path: str) -> Parsed:
    """Comma text with a header line: four exact-text fields, others set aside."""
    fields = [("head", "string"), ("body", "string"), ("color", "string"), ("label", "string")]
    return parse_comma_records(read_text_lines(spark, path, skip_header=True), fields,
                               required_numeric=[], id_cols=["file"])


def text_scan_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Good records of a comma-separated figure file."""
    return comma_figures(spark, path).good.select("head", "body", "color", "label")


def gain_report_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Label entropy splits of comma-text figures (the header skipped, bad records set aside)."""
    return gain_report(text_scan_delimited(spark, path))


# --- card holders: response entropy by residence -------------------------------------------------



def card_positive():
    """Label 1 (responded) is the positive class."""
    return F.col("label") == 1


def holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_holders")


def segment_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, weight and response entropy per residence value."""
    return entropy.segment_entropy(holders(spark, data_dir), "residence", card_positive())


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of splitting card holders on residence."""
    return entropy.information_gain(holders(spark, data_dir), "residence", card_positive())


# --- Reference SQL (DuckDB dialect) over the same tables, used by the tests -----------------------

def _h(n: str, p: str) -> str:
    """Binary entropy in bits of p positives among n, 0 for a pure or empty set."""
    return (f"CASE WHEN {p} > 0 AND {p} < {n} THEN -({p}/{n})*log2({p}/{n}) "
            f"- (({n}-{p})/{n})*log2(({n}-{p})/{n}) ELSE 0 END")


CONTINGENCY_SQL = """
SELECT 'head' AS feature, head AS value, label, count(*) AS n FROM figures GROUP BY head, label
UNION ALL SELECT 'body', body, label, count(*) FROM figures GROUP BY body, label
UNION ALL SELECT 'color', color, label, count(*) FROM figures GROUP BY color, label
UNION ALL SELECT 'all', NULL, label, count(*) FROM figures GROUP BY label
"""

LABEL_ENTROPY_SQL = f"""
SELECT n, n_pos, {_h('n', 'n_pos')} AS entropy
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE label = 'Y') AS n_pos FROM figures)
"""


def _gain_sql(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature,
       (SELECT {_h('n', 'p')} FROM (SELECT count(*) AS n, count(*) FILTER (WHERE label = 'Y') AS p FROM figures))
         AS entropy_before,
       sum(n * {_h('n', 'p')}) / sum(n) AS entropy_after
FROM (SELECT {feature}, count(*) AS n, count(*) FILTER (WHERE label = 'Y') AS p FROM figures GROUP BY {feature})
"""


GAIN_PER_FEATURE_SQL = (
    "SELECT feature, entropy_before, entropy_after, entropy_before - entropy_after AS gain FROM ("
    + " UNION ALL ".join(_gain_sql(f) for f in ["head", "body", "color"]) + ")")


def _nested_sql(second: str) -> str:
    return f"""
SELECT '{second}' AS second,
       (SELECT sum(n * {_h('n', 'p')}) / sum(n)
          FROM (SELECT body, count(*) AS n, count(*) FILTER (WHERE label = 'Y') AS p FROM figures GROUP BY body))
         AS entropy_before,
       sum(n * {_h('n', 'p')}) / sum(n) AS entropy_after
FROM (SELECT body, {second}, count(*) AS n, count(*) FILTER (WHERE label = 'Y') AS p
      FROM figures GROUP BY body, {second})
"""


NESTED_GAIN_SQL = (
    "SELECT second, entropy_before, entropy_after, entropy_before - entropy_after AS gain FROM ("
    + " UNION ALL ".join(_nested_sql(s) for s in ["head", "color"]) + ")")

SEGMENT_ENTROPY_SQL = f"""
SELECT residence, n, n_pos, n / sum(n) OVER () AS weight, {_h('n', 'n_pos')} AS entropy
FROM (SELECT residence, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos
      FROM card_holders GROUP BY residence)
"""

INFORMATION_GAIN_SQL = f"""
WITH s AS (SELECT residence, count(*) AS n, count(*) FILTER (WHERE label = 1) AS p
           FROM card_holders GROUP BY residence),
     t AS (SELECT sum(n) AS n, sum(p) AS p FROM s)
SELECT (SELECT {_h('n', 'p')} FROM t) AS entropy_before,
       sum(n * {_h('n', 'p')}) / sum(n) AS entropy_after,
       (SELECT {_h('n', 'p')} FROM t) - sum(n * {_h('n', 'p')}) / sum(n) AS gain
FROM s
"""
