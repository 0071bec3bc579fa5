from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm import imatch
from quarry.sources.tables import read_table
from tests.llm.odd_rows import no_documents, odd_documents


def test_odd_rows_equal_texts_and_repeated_rows(spark):
    docs = odd_documents(spark)
    rows = imatch.fingerprints(docs, imatch.lexicon(docs, 0.0, 9.0)).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert len(rows) == 11 and rows[0]["ids"] == "x"
    assert prints[1] == prints[2] != prints[7] and prints[3] == prints[4] == prints[5] != prints[6]
    assert imatch.fingerprints(no_documents(spark), imatch.lexicon(no_documents(spark))).count() == 0


def test_lexicon_keeps_the_band(spark):
    docs = spark.createDataFrame([(i, f"all {'half' if i % 2 else ''} only{i}") for i in range(100)], "doc_id long, text string")
    kept = {r["term"] for r in imatch.lexicon(docs, 0.5, 3.0).collect()}
    assert kept == {spark.range(1).select(F.hash(F.lit("half"))).first()[0]}


def test_a_small_edit_keeps_documents_alike_and_others_apart(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("n_chars > 500").select("doc_id", "text")
    edited = docs.select("doc_id", F.expr(
        "concat(substring(text, 1, int(length(text) * 0.9)), ' entirely new ending')").alias("text"))
    kept = imatch.lexicon(docs).checkpoint()
    one = imatch.fingerprints(docs, kept)
    two = imatch.fingerprints(edited, kept).select("doc_id", F.col("fingerprint").alias("edited"))
    other = one.select((F.col("doc_id") + 1).alias("doc_id"), F.col("fingerprint").alias("other"))
    means = one.join(two, "doc_id").join(other, "doc_id").agg(
        F.avg(imatch.likeness(F.col("fingerprint"), F.col("edited"))),
        F.avg(imatch.likeness(F.col("fingerprint"), F.col("other")))).first()
    assert means[0] > 0.6 and means[1] < 0.1
