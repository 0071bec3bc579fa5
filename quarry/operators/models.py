"""Feature preparation, seeded splits, MLlib regression models and ROC area.

Models are fitted with ``pyspark.ml``: the data stays distributed and only
coefficients reach the driver. Results are reported as DataFrames: a
(term, estimate) table for coefficients and scored rows for predictions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import seeded_train_flag
from quarry.operators.neighbors import complete_rows

SPLIT_SEED = 5043


def assemble_features(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Pack ``features`` in order into an MLlib vector column (rows with a null feature dropped)."""
    used = complete_rows(df, features)
    used = used.select(*[c for c in used.columns if c not in features],
                       *[F.col(f).cast("double").alias(f) for f in features])
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(used)


def features_as_array(df: DataFrame, features: list[str], keep: list[str], label: str) -> DataFrame:
    """Assembled features as ``array<double>`` beside ``keep`` and the label."""
    v = assemble_features(df, features)
    return v.select(*keep, vector_to_array("features").alias("features"), F.col(label).cast("double").alias(label))


def frequency_index(df: DataFrame, label: str) -> DataFrame:
    """label, n and index: 0 for the most frequent value, ties ordered by the value's text.

    The counts table has one row per distinct label value, so the ordering
    window runs over that small table only.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(label).cast("string").asc())
    return counts.select(label, "n", (F.row_number().over(w) - 1).cast("int").alias("index"))


def apply_index(df: DataFrame, index: DataFrame, label: str, out: str = "label_index") -> DataFrame:
    """Replace label values by their frequency index (the index table is one row per value)."""
    return df.join(F.broadcast(index.select(label, F.col("index").cast("double").alias(out))), label)


def seeded_split(df: DataFrame, key: str, seed: int = SPLIT_SEED, train_percent: int = 70) -> DataFrame:
    """Add ``is_train`` from a seeded md5 hash of the key: stable across runs and partitionings."""
    return df.withColumn("is_train", seeded_train_flag(seed, key, train_percent))


def fit_linear(df: DataFrame, features: list[str], label: str):
    """Least squares with intercept and no penalty (normal-equation solver, exact)."""
    data = assemble_features(df.where(F.col(label).isNotNull()), features)
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, solver="normal", standardization=False)
    return lr.fit(data)


def model_terms(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """(term, estimate) for each feature and the intercept of a fitted linear or logistic model."""
    rows = [(f, float(c)) for f, c in zip(features, model.coefficients.toArray(), strict=True)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, estimate double")


def fit_logistic(df: DataFrame, features: list[str], label: str, tol: float = 1e-12, max_iter: int = 1000):
    """Unpenalised binary logistic regression with intercept, fitted to tight tolerance."""
    data = assemble_features(df, features)
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, tol=tol, maxIter=max_iter, family="binomial",
                            standardization=True)
    return lr.fit(data)


def logistic_scores(model, df: DataFrame, features: list[str], keep: list[str], label: str) -> DataFrame:
    """margin, probability of class 1 and 0/1 prediction (probability > 0.5) per row."""
    b = model.coefficients.toArray()
    margin = F.lit(float(model.intercept))
    for f, c in zip(features, b, strict=True):
        margin = margin + F.lit(float(c)) * F.col(f).cast("double")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (complete_rows(df, features)
            .select(*keep, F.col(label).cast("double").alias(label), margin.alias("margin"))
            .withColumn("probability", prob)
            .withColumn("prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))))


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``; ties count one half.

    MLlib's evaluator sorts by score in a distributed way; with ``numBins=0``
    every distinct score is a threshold, so the area is exact.
    """
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                     F.col(label).cast("double").alias(label)))


def class_counts(scored: DataFrame, label: str):
    row = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])
