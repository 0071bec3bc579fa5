from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.sources.tables import read_table
from tests.llm.odd_rows import no_documents, odd_documents


def test_each_stage_keeps_columns_and_drops_only_what_it_should(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    labels = read_table(spark, sf0001, "labels")
    good = corpus_pipeline.keep_good(spark, docs, sf0001)
    assert good.columns == docs.columns
    judged = good.join(labels, "doc_id")
    assert judged.where("quality = 1").count() >= 0.95 * labels.where("quality = 1").count()
    formed = corpus_pipeline.keep_well_formed(spark, docs, sf0001)
    assert formed.columns == docs.columns and 0 < formed.count() < docs.count()
    single = corpus_pipeline.drop_near_copies(spark, docs, sf0001)
    assert single.columns == docs.columns
    assert single.select("text").distinct().count() == single.count() < docs.count()


def test_stages_take_odd_rows_and_an_empty_table(spark, sf0001):
    for docs in (odd_documents(spark), no_documents(spark)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, sf0001)
            assert kept.columns == docs.columns and kept.count() <= docs.count()
            docs = kept.checkpoint()


def test_the_whole_run_packs_documents(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.where("length = 0 OR length > 4096").count() == 0 < pieces.count()


def test_one_row_of_each_group_stays(spark, sf0001):
    text = "The quick brown fox jumps over the lazy dog near the old river bank today."
    rows = [(5, text), (5, text), (7, text), (None, text), (None, "another text without an id"), (None, "another text without an id"),
            (None, None), (9, "something else entirely stands in this row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.lit("given"))
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf0001).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [
        (0, ""), (0, "another text without an id"), (5, text), (9, "something else entirely stands in this row")]
    assert {r["row_key"] for r in kept} == {"given"}
