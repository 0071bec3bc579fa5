"""Buying sessions per customer, kept up to date while invoice lines stream in.

Lines of one customer and day always share a session, so each batch is reduced
to one span per customer and day before the spans are merged with the open
sessions. A session stays open until no line in time can touch it any more;
then it moves to the closed ones and out of the work of later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_cost
from quarry.functions.time import utc_day
from quarry.streaming.jobs import StreamPaths, checkpoint_settings, drain

PAUSE = "interval 24 hours"
LATENESS = "interval 30 days"
TOTAL = "decimal(38,2)"
SESSION = ["customer_id", "session_start", "session_end", "lines", "total_cost"]
STORED = f"customer_id bigint, session_start timestamp, session_end timestamp, lines bigint, total_cost {TOTAL}, batch_id bigint"


def day_spans(lines: DataFrame) -> DataFrame:
    """First and last time, lines and exact cost per customer and UTC day."""
    return lines.groupBy(F.col("customer_id").cast("bigint").alias("customer_id"), utc_day(F.col("invoice_date")).alias("day")).agg(
        F.min("invoice_date").alias("session_start"), F.max("invoice_date").alias("session_end"), F.count("*").alias("lines"),
        F.sum(exact_cost("unit_price", "quantity")).cast(TOTAL).alias("total_cost")).select(*SESSION)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Join spans of a customer that overlap or lie at most a day apart."""
    order = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    end_so_far = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("session_start") > end_so_far + F.expr(PAUSE), F.lit(True))
    return (spans.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(order))
            .groupBy("customer_id", "number").agg(
                F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                F.sum("lines").alias("lines"), F.sum("total_cost").cast(TOTAL).alias("total_cost")).select(*SESSION))


def customer_sessions(spark: SparkSession, invoices: DataFrame, paths: StreamPaths) -> DataFrame:
    """Sessions of a stream of invoice lines in order of arrival, once it is drained; open sessions are included.

    A pause of over 24 hours between invoices ends a session. Lines that arrive
    over 30 days after their invoice go unchanged to ``<table>/late``. Every
    batch writes to folders of its own number, or in turn to one of two for open
    sessions, so a batch that is run again after a stop changes nothing.
    """
    def open_after(own: SparkSession, batch_id: int) -> DataFrame:
        return own.read.schema(STORED).parquet(f"{paths.table}/open/turn={batch_id % 2}").where(F.col("batch_id") == batch_id)

    def take(batch: DataFrame, batch_id: int) -> None:
        in_time = F.col("arrived_at") <= F.col("invoice_date") + F.expr(LATENESS)
        known = batch.where("customer_id IS NOT NULL").persist()
        try:
            known.where(~in_time).write.mode("overwrite").parquet(f"{paths.table}/late/batch={batch_id}")
            spans = day_spans(known.where(in_time))
            if batch_id:
                spans = spans.unionByName(open_after(batch.sparkSession, batch_id - 1).where("customer_id IS NOT NULL").select(*SESSION))
            newest = F.timestamp_micros(F.lit(known.agg(F.max(F.unix_micros("arrived_at"))).first()[0]).cast("bigint"))
            # Lines still to come are at most 30 days older than the newest arrival.
            done = F.coalesce(F.col("session_end") + F.expr(PAUSE) < newest - F.expr(LATENESS), F.lit(False))
            merged = merge_spans(spans).withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("done", done).persist()
            try:
                merged.where("done").drop("done").write.mode("overwrite").parquet(f"{paths.table}/closed/batch={batch_id}")
                # A row without a customer marks the batch, also when no session is open.
                mark = batch.sparkSession.range(1).select(*[F.lit(None).alias(c) for c in SESSION], F.lit(batch_id).alias("batch_id"))
                still_open = merged.where("NOT done").drop("done").unionByName(mark)
                still_open.write.mode("overwrite").parquet(f"{paths.table}/open/turn={batch_id % 2}")
            finally:
                merged.unpersist()
        finally:
            known.unpersist()

    with checkpoint_settings(spark, paths.checkpoint):
        query = (invoices.writeStream.foreachBatch(take).option("checkpointLocation", paths.checkpoint)
                 .trigger(availableNow=True).start())
    drain(query)
    last = spark.read.schema(STORED).parquet(f"{paths.table}/open").agg(F.max("batch_id")).first()[0]
    closed = spark.read.schema(STORED).parquet(f"{paths.table}/closed")
    sessions = closed.select(*SESSION).unionByName(open_after(spark, last).where("customer_id IS NOT NULL").select(*SESSION))
    return sessions.withColumn("total_cost", F.col("total_cost").cast("double"))


SESSIONS_SQL = """
WITH l AS (SELECT customer_id, invoice_date AT TIME ZONE 'UTC' AS t, CAST(unit_price AS DECIMAL(18,2)) * CAST(quantity AS DECIMAL(12,0)) AS cost
           FROM invoice_lines WHERE customer_id IS NOT NULL AND arrived_at <= invoice_date + INTERVAL 720 HOUR),
     s AS (SELECT *, CASE WHEN t <= lag(t) OVER w + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts FROM l WINDOW w AS (PARTITION BY customer_id ORDER BY t)),
     n AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS number FROM s)
SELECT customer_id, min(t) AS session_start, max(t) AS session_end, count(*) AS lines, CAST(sum(cost) AS DOUBLE) AS total_cost
FROM n GROUP BY customer_id, number
"""
