"""What customers do after a purchase: come back in later months, or bring things back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import utc_day, utc_month

CANCELLED = "startswith(invoice_no, 'C')"


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: the cohort's size, how many bought again, and their share.

    Cancellations and lines without a customer don't count. Months in which nobody of a cohort bought are listed, too.
    """
    months = lines.where(f"customer_id IS NOT NULL AND NOT {CANCELLED}").select(
        "customer_id", utc_month(F.col("invoice_date")).alias("month")).distinct()
    counts = (months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active")))
    # From here on there is one row per pair of calendar months at most.
    last = F.max("month").over(Window.partitionBy(F.lit(0)))
    sizes = counts.withColumn("last", last).where("month = cohort_month").select(
        "cohort_month", F.col("active").alias("cohort_size"), F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month"))
    return (sizes.join(counts, ["cohort_month", "month"], "left").fillna(0, ["active"])
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")))


def returned_purchases(lines: DataFrame) -> DataFrame:
    """Each cancelled product with the customer's latest purchase of it up to then, and the days in between.

    Only the times of the invoices matter, not when their lines arrived. Each
    customer's history of a product is searched month by month, and the latest
    purchase of earlier months is handed on, so a customer with a large share of
    all lines is spread over tasks.
    """
    key = ["customer_id", "stock_code"]
    events = (lines.where("customer_id IS NOT NULL")
              .groupBy(*key, F.col("invoice_date").alias("at"), F.when(F.expr(CANCELLED), F.col("invoice_no")).alias("returned"))
              .agg(F.min("invoice_no").alias("first_no"))
              .select(*key, "at", "returned", utc_month(F.col("at")).alias("month"),
                      F.when(F.col("returned").isNull(), F.struct("at", "first_no")).alias("bought")))
    so_far = Window.partitionBy(*key, "month").orderBy("at")  # up to and including the same instant
    returns = events.withColumn("recent", F.max("bought").over(so_far)).where("returned IS NOT NULL")
    earlier = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = events.groupBy(*key, "month").agg(F.max("bought").alias("latest")).select(
        *key, "month", F.max("latest").over(earlier).alias("earlier"))
    return (returns.join(handed_on, [*key, "month"]).withColumn("purchase", F.coalesce("recent", "earlier"))
            .select(F.col("returned").alias("invoice_no"), *key, F.col("at").alias("returned_at"),
                    F.col("purchase.at").alias("purchased_at"), F.col("purchase.first_no").alias("purchase_no"),
                    F.date_diff(utc_day(F.col("at")), utc_day(F.col("purchase.at"))).alias("days_kept")))
