"""Retail invoice operators: projections, line cost, daily spend, rankings and data-quality counts.

Every function takes and returns DataFrames and works on batch and streaming
inputs alike where the operation allows it. Money is summed as an exact decimal
and turned into double only at the end, so totals are exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_cost
from quarry.functions.time import utc_day, utc_month
from quarry.operators.ordering import with_global_position
from quarry.session import checkpoint_root

DAY = "1 day"


def project_columns(invoices: DataFrame) -> DataFrame:
    """customer_id, invoice_date, quantity as double and unit_price, one row per input row."""
    return invoices.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("invoice_date"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
    )


def line_costs(invoices: DataFrame, price: str = "unit_price", quantity: str = "quantity",
               customer: str = "customer_id", time: str = "invoice_date") -> DataFrame:
    """customer_id, exact decimal total_cost = price × quantity, invoice_date."""
    return invoices.select(
        F.col(customer).alias("customer_id"),
        exact_cost(price, quantity).alias("total_cost"),
        F.col(time).alias("invoice_date"),
    )


def derive_column(invoices: DataFrame) -> DataFrame:
    """Each line's cost as double beside customer and invoice time."""
    return line_costs(invoices).select(
        "customer_id", F.col("total_cost").cast("double").alias("total_cost"), "invoice_date")


def daily_spend(invoices: DataFrame, price: str = "unit_price", quantity: str = "quantity",
                customer: str = "customer_id", time: str = "invoice_date") -> DataFrame:
    """Sum of line cost per customer per one-day UTC tumbling window of invoice time.

    Null customers form a group of their own; null costs are skipped and a
    group whose costs are all null totals null. The same plan runs on a stream.
    Partial aggregation runs before the shuffle, so a hot customer costs one
    partial row per task rather than its raw lines.
    """
    costs = line_costs(invoices, price, quantity, customer, time)
    return (costs.groupBy("customer_id", F.window("invoice_date", DAY).alias("w"))
            .agg(F.sum("total_cost").alias("total_cost"))
            .select(
                F.col("customer_id").cast("bigint").alias("customer_id"),
                F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"),
                F.col("total_cost").cast("double").alias("total_cost")))


def top_line_costs(invoices: DataFrame, k: int = 10) -> DataFrame:
    """The k lines with the largest cost, ranked 1..k; null costs are not candidates.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own k best rows and only those reach the final merge.
    """
    cost = exact_cost("unit_price", "quantity")
    top = (invoices.withColumn("line_cost_dec", cost)
           .where(F.col("line_cost_dec").isNotNull())
           .orderBy(F.col("line_cost_dec").desc(), F.col("invoice_no").asc_nulls_last(),
                    F.col("stock_code").asc_nulls_last(), F.col("arrived_at").asc_nulls_last(),
                    F.col("customer_id").asc_nulls_last())
           .limit(k))
    # At most k rows remain, so this window is bounded by k.
    rank_w = Window.orderBy(F.col("line_cost_dec").desc(), F.col("invoice_no").asc_nulls_last(),
                            F.col("stock_code").asc_nulls_last(), F.col("arrived_at").asc_nulls_last(),
                            F.col("customer_id").asc_nulls_last())
    return top.select(
        F.row_number().over(rank_w).cast("int").alias("rank"),
        "invoice_no", "stock_code", F.col("customer_id").cast("bigint").alias("customer_id"),
        "invoice_date", F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("line_cost_dec").cast("double").alias("line_cost"))


# SQL run over the registered daily spend view; a total order keeps positions stable.
RANKED_PURCHASES_SQL = """
SELECT customer_id, window_start, window_end, total_cost
FROM {view}
ORDER BY total_cost DESC NULLS LAST, customer_id ASC NULLS LAST, window_start ASC
"""


def ranked_view_query(spark: SparkSession, daily: DataFrame, view: str = "customer_purchases") -> DataFrame:
    """Register ``daily`` as ``view``, query it in SQL by total cost descending, number the rows.

    Positions are assigned by the distributed global-position operator, not a
    single-task window, so the numbering scales with the table.
    """
    daily.createOrReplaceTempView(view)
    ordered = spark.sql(RANKED_PURCHASES_SQL.format(view=view))
    ranked = with_global_position(
        ordered,
        [F.col("total_cost").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
         F.col("window_start").asc()],
        "pos")
    return ranked.select("pos", "customer_id", "window_start", "window_end", "total_cost")


def daily_top_customers(daily: DataFrame, k: int = 3) -> DataFrame:
    """Per day, the k customers with the largest spend (null customer last on ties).

    ``row_number() <= k`` over a per-day window plans as WindowGroupLimit, which
    keeps k rows per day in every task before the shuffle.
    """
    w = Window.partitionBy("window_start").orderBy(
        F.col("total_cost").desc(), F.col("customer_id").asc_nulls_last())
    return (daily.where(F.col("total_cost").isNotNull())
            .withColumn("pos", F.row_number().over(w).cast("int"))
            .where(F.col("pos") <= k)
            .select("window_start", "pos", "customer_id", "total_cost"))


def approx_daily_spend_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of customer-day spend per day, with the exact count.

    percentile_approx keeps a mergeable sketch per group, so each day costs a
    bounded sketch however many customers it has; rank error is 1/accuracy.
    """
    q = F.percentile_approx("total_cost", [0.5, 0.9, 0.99], accuracy)
    return (daily.where(F.col("total_cost").isNotNull())
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("window_start", "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_daily_distinct_customers(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null customers per UTC day of invoice time."""
    return (invoices.groupBy(F.window("invoice_date", DAY).alias("w"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("customers").cast("bigint").alias("customers")))


def country_spend(invoices: DataFrame) -> DataFrame:
    """Lines, share of the month's lines and total cost per country and UTC month of invoice time.

    The share is taken over the aggregated rows, one per country and month.
    """
    totals = (invoices.groupBy("country", utc_month(F.col("invoice_date")).alias("month"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(exact_cost("unit_price", "quantity")).alias("cost")))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("month"))
    return totals.select("country", "month", "lines", share.alias("line_share"), F.col("cost").cast("double").alias("total_cost"))


def customer_rfm_scores(invoices: DataFrame) -> DataFrame:
    """Score each customer with a purchase from 1 to 5 on recency, number of invoices and spend.

    A score is ``1 + floor(5 w / n)`` for ``w`` of ``n`` customers with a strictly worse
    value, so equal values share a score. Invoices starting with ``C`` cancel: they
    lower the spend but are no purchases.
    """
    purchase = ~F.col("invoice_no").startswith("C")
    per_invoice = (invoices.where("customer_id IS NOT NULL").groupBy("customer_id", "invoice_no")
                   .agg(F.sum(exact_cost("unit_price", "quantity")).alias("cost"), F.max("invoice_date").alias("last")))
    customers = (per_invoice.groupBy("customer_id")
                 .agg(F.max(F.when(purchase, F.col("last"))).alias("last"), F.count_if(purchase).alias("invoices"),
                      F.coalesce(F.sum("cost"), F.lit(0)).alias("spend")).where("invoices > 0"))
    newest = invoices.agg(F.max("invoice_date").alias("newest"))
    checkpoint_root(invoices.sparkSession)
    scored = (customers.crossJoin(F.broadcast(newest))  # a single row
              .withColumn("recency_days", F.datediff(utc_day(F.col("newest")), utc_day(F.col("last"))))
              .select("customer_id", "recency_days", "invoices", "spend").checkpoint())
    n = scored.count()
    for value, score, worst_first in [("recency_days", "r_score", F.desc), ("invoices", "f_score", F.asc), ("spend", "m_score", F.asc)]:
        first = with_global_position(scored.select(value), [worst_first(value)]).groupBy(value).agg(F.min("pos").alias("first"))
        scored = scored.join(first, value).withColumn(score, F.floor((F.col("first") - 1) * 5 / n).cast("int") + 1).drop("first")
    return scored.select("customer_id", "recency_days", "invoices", F.col("spend").cast("double").alias("spend"),
                         "r_score", "f_score", "m_score")


def random_split(rows: DataFrame, train_share: float = 0.7, seed: int = 5043) -> DataFrame:
    """Add ``is_train``, drawn for each row on its own, for tables without a key.

    Repeated rows are drawn separately. The draw follows a row's place in its
    partition: read files directly, as a shuffle may deal rows differently when repeated.
    """
    return rows.withColumn("is_train", F.rand(seed) < train_share)


QUALITY_CHECKS = [
    "null_customer", "null_price", "zero_price", "negative_price", "cancellation",
    "negative_quantity", "late", "blank_description", "repeated",
]


def invoice_quality_report(invoices: DataFrame, late_hours: int = 24) -> DataFrame:
    """Rows meeting each data-quality check, every row counted.

    One scan: rows are grouped on all columns (partial aggregation collapses
    exact repeats inside each task before the shuffle, so a heavily repeated
    row costs one row per task), and every check is then a sum of group sizes
    over the groups that meet it. ``repeated`` is Σ(size − 1).
    """
    late_us = late_hours * 3600 * 1_000_000
    lateness = F.unix_micros("arrived_at") - F.unix_micros("invoice_date")
    predicates: dict[str, Column] = {
        "null_customer": F.col("customer_id").isNull(),
        "null_price": F.col("unit_price").isNull(),
        "zero_price": F.col("unit_price") == 0,
        "negative_price": F.col("unit_price") < 0,
        "cancellation": F.col("invoice_no").startswith("C"),
        "negative_quantity": F.col("quantity") < 0,
        "late": lateness > late_us,
        "blank_description": F.col("description").isNull() | (F.trim("description") == ""),
    }
    groups = invoices.groupBy(*invoices.columns).agg(F.count(F.lit(1)).alias("_c"))
    sums = [F.coalesce(F.sum(F.when(F.coalesce(p, F.lit(False)), F.col("_c"))), F.lit(0)).alias(k)
            for k, p in predicates.items()]
    sums.append(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated"))
    totals = groups.agg(*sums)
    return (totals.unpivot([], QUALITY_CHECKS, "check", "n")
            .select("check", F.col("n").cast("bigint").alias("n")))
