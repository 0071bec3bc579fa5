"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow random-forest trees propose conjunctions such as "few capitals and few
symbols". An L1-penalised logistic regression keeps the few that matter, and
the survivors become one Spark column, so scoring a corpus is a plain
projection: no shuffle, no Python, no model object on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import bind, words
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

STATISTICS = ("word_length", "capitals", "digits", "symbols", "marks", "bars", "other",
              "word_variety", "distinct_lines")

Condition = tuple[int, bool, float]  # statistic's position, whether it is at most the bound, bound


@dataclass(frozen=True)
class RuleModel:
    """Conjunctions of threshold tests with their logistic weights."""

    rules: tuple[tuple[Condition, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of good quality, from a struct made by :func:`text_statistics`."""
        margin = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            margin = margin + F.when(_holds(rule, statistics), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-margin))


def text_statistics(text: Column) -> Column:
    """Struct of the numbers the rules test: shares of character kinds and of repeated words and lines.

    A null text counts as empty; an empty text has no share of anything and one distinct line.
    """
    text = F.coalesce(text, F.lit(""))

    def measure(parts: Column) -> Column:
        solid, found, lines = parts["solid"], parts["words"], parts["lines"]
        chars = F.greatest(F.char_length(solid), F.lit(1))
        count = F.greatest(F.size(found), F.lit(1))

        def share(kind: str) -> Column:
            return F.regexp_count(solid, F.lit(kind)) / chars

        return F.struct(
            (F.char_length(solid) / count).alias("word_length"),
            share(r"\p{Lu}").alias("capitals"),
            share(r"[0-9]").alias("digits"),
            share(r"[#*$%&<>@^~=+_{}\\]").alias("symbols"),
            share(r"[!?]").alias("marks"),
            share(r"\|").alias("bars"),
            share(r"[^\p{L}\p{M}0-9.,;:'\"()!?|#*$%&<>@^~=+_{}\\-]").alias("other"),
            # A ratio of logarithms: the plain share of distinct words falls with a text's length.
            (F.log1p(F.size(F.array_distinct(found)).cast("double"))
             / F.log1p(count.cast("double"))).alias("word_variety"),
            (F.size(F.array_distinct(lines)) / F.size(lines)).alias("distinct_lines"))

    def split_up(found: Column) -> Column:
        return F.struct(F.array_join(found, "").alias("solid"), found.alias("words"),
                        F.split(text, "\n").alias("lines"))

    return bind(bind(words(text), split_up), measure)


def fit_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.0005,
              seed: int = 7) -> RuleModel:
    """Fit a model to rows of ``stats`` (see :func:`text_statistics`) and ``label`` 0 or 1.

    Without examples of both classes there is nothing to tell apart: the model
    then has no rules and scores every text with the smoothed share of label 1.
    """
    counts = {row["label"]: row["n"] for row in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleModel((), (), _logit((good + 1) / (good + bad + 2)))
    table = examples.select(F.col("label").cast("double").alias("label"),
                            *[F.col("stats")[name].alias(name) for name in STATISTICS])
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(table)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_paths(tree.toDebugString)})
    if not rules:
        return RuleModel((), (), _logit(good / (good + bad)))
    stats = F.struct(*STATISTICS)
    tests = F.array(*[_holds(rule, stats).cast("double") for rule in rules])
    matrix = table.select("label", array_to_vector(tests).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50,
                               standardization=False).fit(matrix)
    kept = [(rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients.toArray(), strict=True) if weight]
    return RuleModel(tuple(rule for rule, _ in kept), tuple(weight for _, weight in kept), float(lasso.intercept))


def tree_paths(description: str) -> set[tuple[Condition, ...]]:
    """Every path from the root to an inner node or leaf, as a sorted conjunction.

    ``description`` is the text that Spark prints for a decision tree, where each
    branch is a line ``If (feature 2 <= 0.5)`` or ``Else (feature 2 > 0.5)``
    indented by its depth.
    """
    paths, open_tests = set(), []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if test:
            indent = len(test[1])
            open_tests = [t for t in open_tests if t[0] < indent]
            open_tests.append((indent, (int(test[2]), test[3] == "<=", float(test[4]))))
            paths.add(tuple(sorted({condition for _, condition in open_tests})))
    return paths


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Statistics and labels of at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    The bound keeps the chosen ids small enough to broadcast, so texts aren't
    shuffled to find the examples.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", text_statistics(F.col("text")).alias("stats")))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> RuleModel:
    """Fit the rules to the labelled documents outside the held-out third."""
    checkpoint_root(docs.sparkSession)
    examples = labelled_statistics(docs, labels.where(~held_out(F.col("doc_id"))), max_labelled)
    # The bounded sample fits a few tasks, which makes the solver's many short passes quick.
    return fit_rules(examples.repartition(4).checkpoint())


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of a half) to each row of ``docs``.

    Repeated rows are scored alike and a null text as an empty one. Columns of
    these two names are replaced; all others pass through.
    """
    scored = docs.withColumn("score", bind(text_statistics(F.col("text")), model.score))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def _holds(rule: tuple[Condition, ...], statistics: Column) -> Column:
    test = F.lit(True)
    for position, at_most, bound in rule:
        value = statistics[STATISTICS[position]]
        test = test & (value <= bound if at_most else value > bound)
    return test


def _logit(share: float) -> float:
    return log(share / (1 - share))
