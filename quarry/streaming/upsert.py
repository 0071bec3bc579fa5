"""Keep a daily-spend table current by merging arrival days of invoice lines into it.

The table has one row per customer and invoice day, in a partition per invoice
day. A late line therefore rewrites the partition of its own day and no other.
Each row lists the arrival days that it includes, so merging a day again, or
again after a run that stopped half-way, changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_cost
from quarry.functions.time import utc_day
from quarry.operators.relational import DAY
from quarry.session import checkpoint_root, work_dir
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)
TOTAL = "decimal(38,2)"
KEY = ["customer_id", "window_start", "window_end"]


def merge_arrival_days(lines: DataFrame, table: str) -> DataFrame:
    """Merge the arrival days of ``lines`` into ``table`` by customer and invoice day; returns the table.

    ``lines`` must hold all lines of the arrival days it contains. What a row
    includes already is skipped, and the log counts the skipped lines.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    days = lines.withColumn("arrival_day", utc_day(F.col("arrived_at"))).groupBy(
        "arrival_day", F.col("customer_id").cast("bigint").alias("customer_id"), F.window("invoice_date", DAY).alias("w")).agg(
        F.sum(exact_cost("unit_price", "quantity")).cast(TOTAL).alias("total_cost"), F.count("*").alias("lines")).select(
        "arrival_day", "customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_cost", "lines",
        utc_day(F.col("w.start")).alias("invoice_day")).checkpoint()
    touched = [r[0] for r in days.select("invoice_day").distinct().collect()]  # at most one per calendar day
    added = days.select(*KEY, "invoice_day", "total_cost", F.array("arrival_day").alias("arrival_days"))
    try:
        held = spark.read.parquet(table).where(F.col("invoice_day").isin(touched))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        known = held.select(F.col("customer_id").alias("id"), F.col("window_start").alias("start"), F.explode("arrival_days").alias("day"))
        same = (F.col("customer_id").eqNullSafe(F.col("id")) & (F.col("window_start") == F.col("start")) & (F.col("arrival_day") == F.col("day")))
        for row in days.join(known, same, "left_semi").groupBy("arrival_day").agg(F.sum("lines").alias("lines")).collect():
            log.warning("skipped %d lines of arrival day %s, which was applied before", row["lines"], row["arrival_day"])
        new = days.join(known, same, "left_anti").select(*KEY, "invoice_day", "total_cost", F.array("arrival_day").alias("arrival_days"))
        added = new.unionByName(held.select(*new.columns))
    merged = added.groupBy(*KEY, "invoice_day").agg(
        F.sum("total_cost").cast(TOTAL).alias("total_cost"), F.flatten(F.collect_list("arrival_days")).alias("arrival_days"))
    # The result is saved first, since it is read from the partitions that it replaces. Large days are spread over tasks.
    (merged.checkpoint().hint("rebalance", "invoice_day").write.partitionBy("invoice_day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(table))
    return read_daily_spend(spark, table)


def read_daily_spend(spark: SparkSession, table: str) -> DataFrame:
    """One row per customer and day; a total is null only if all its costs are."""
    return spark.read.parquet(table).select(*KEY, F.col("total_cost").cast("double").alias("total_cost"))


def daily_spend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all arrival days of the invoice feed into a new daily-spend table."""
    return merge_arrival_days(read_table(spark, data_dir, "invoice_lines"), f"{work_dir(spark, 'upsert')}/daily_spend")
