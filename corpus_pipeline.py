"""Corpus preparation: documents in, packed training sequences out.

Each stage takes the documents that the one before it kept. Between stages the
rows are written as Parquet under the shared folder of ``spark.checkpoint.dir``
and read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import packing, quality_model, quality_rules, simhash
from quarry.llm.columns import bind
from quarry.session import work_dir
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier takes for junk."""
    model = quality_model.fit_on(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(bind(quality_model.text_statistics(F.col("text")), model.score) >= 0.5)


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the current policy of quality rules."""
    ledger = quality_rules.rule_ledger(docs.select(F.struct("*").alias("document"), "text"))
    return ledger.where(quality_rules.passes(quality_rules.CURRENT_POLICY)).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or any if no row has an id.

    Rows are told apart by id and text. Only rows that repeat both are compared
    again, so the other texts aren't shuffled for it.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("content"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, max_bits=2)
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("row_key")).agg(
        F.count("*").alias("row_copies")).checkpoint()
    keyed = docs.select(key.alias("row_key"), F.struct("*").alias("document"))
    single = keyed.join(first.where("row_copies = 1"), "row_key", "left_semi")
    repeated = keyed.join(first.where("row_copies > 1"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining documents into sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_well_formed),
    ("near-duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder = work_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
