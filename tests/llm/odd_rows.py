"""Small tables with awkward rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today."),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank today."),
    (3, None),
    (4, ""),
    (5, " \t\n\x0b "),
    (6, "one"),
    (7, "É clair   naïve 😀😀 ß <|endoftext|> don't  stop\r\n\r\n"),
    (8, "long " * 30_000),
    (9, "a b c d e f g a b c d e x\nsame line\nsame line\n#$% | <>"),
    (9, "a b c d e f g a b c d e x\nsame line\nsame line\n#$% | <>"),
    (None, "a row without an id has words of its own and ends here"),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls, empty, blank and very long texts, ties, a repeated row and clashing column names."""
    rows = [(doc_id, text, None, "web", None) for doc_id, text in TEXTS]
    return spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS score", "'x' AS ids", "2 AS part", "'y' AS root")


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS)
