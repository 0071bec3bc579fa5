"""Retail invoice jobs over the ``invoice_lines`` table.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import purchases, summaries
from quarry.operators import relational as rel
from quarry.operators.baskets import closest_items
from quarry.sources.csv import read_csv_inferred
from quarry.sources.parquet import write_and_read_back, write_parquet
from quarry.sources.tables import read_table
from quarry.session import work_dir

PRODUCT_CODE = r"\A[0-9]{5}[A-Za-z]?\z"


def invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer spend per UTC day of invoice time; late arrivals count like the rest."""
    return rel.daily_spend(invoices(spark, data_dir))


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line cost = unit price × quantity beside customer and invoice time."""
    return rel.derive_column(invoices(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, invoice time, quantity as double and unit price."""
    return rel.project_columns(invoices(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k invoice lines with the largest cost."""
    return rel.top_line_costs(invoices(spark, data_dir), k)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend registered as ``customer_purchases`` and ranked in SQL by total cost."""
    return rel.ranked_view_query(spark, rel.daily_spend(invoices(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product the k others whose invoices overlap most with its own; cancellations and charges don't count."""
    bought = invoices(spark, data_dir).where(~F.col("invoice_no").startswith("C") & F.col("stock_code").rlike(PRODUCT_CODE))
    contents = bought.select(F.col("invoice_no").alias("basket"), F.col("stock_code").alias("item"))
    return closest_items(contents, k).withColumnsRenamed({"item": "stock_code", "other": "other_code"})


def daily_top_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k biggest spenders of each UTC day."""
    return rel.daily_top_customers(rel.daily_spend(invoices(spark, data_dir)), k)


def approx_daily_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of customer-day spend for each day."""
    return rel.approx_daily_spend_quantiles(rel.daily_spend(invoices(spark, data_dir)))


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per UTC day."""
    return rel.approx_daily_distinct_customers(invoices(spark, data_dir))


def invoice_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data-quality check of the invoice feed."""
    return rel.invoice_quality_report(invoices(spark, data_dir))


def invoice_country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far one country dominates the feed: lines and spend per country and month."""
    return rel.country_spend(invoices(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored on how recently, how often and for how much they bought."""
    return rel.customer_rfm_scores(invoices(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each month of first purchase buy again in later months."""
    return purchases.cohort_retention(invoices(spark, data_dir))


def returned_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled products with the purchase that they undo, and how long they were kept."""
    return purchases.returned_purchases(invoices(spark, data_dir))


def spend_period_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spend quantiles and customer numbers per week and month, answered from one stored summary per day."""
    out = out_dir or work_dir(spark, "day-summaries") + "/table"
    return summaries.period_summaries(write_and_read_back(spark, summaries.day_summaries(invoices(spark, data_dir)), out))


def invoice_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 70 % of the invoice lines for training, the others for tests."""
    return rel.random_split(invoices(spark, data_dir))


# Daily spend over the registered CSV feed, as SQL text; money summed exactly.
DAILY_SPEND_FROM_VIEW_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       w.start AS window_start,
       w.end AS window_end,
       CAST(total AS DOUBLE) AS total_cost
FROM (
  SELECT customer_id,
         window(invoice_date, '1 day') AS w,
         SUM(CAST(unit_price AS DECIMAL(18,2)) * CAST(quantity AS DECIMAL(12,0))) AS total
  FROM {view}
  GROUP BY customer_id, window(invoice_date, '1 day')
)
"""


def daily_spend_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None,
                         view: str = "retail_data") -> DataFrame:
    """Read a header CSV feed with inferred types, total spend per customer-day in SQL, save it.

    The feed is registered under ``view``; the totals are written as Parquet
    to ``out_dir`` (a fresh folder under the checkpoint root by default) and
    returned as read back from there.
    """
    feed, _schema = read_csv_inferred(spark, csv_dir)
    feed.createOrReplaceTempView(view)
    totals = spark.sql(DAILY_SPEND_FROM_VIEW_SQL.format(view=view))
    out = out_dir or work_dir(spark, "daily-spend") + "/table"
    write_parquet(totals, out)
    return spark.read.parquet(out)


def csv_feed(spark: SparkSession, csv_dir: str) -> DataFrame:
    """A header CSV feed read with its schema inferred once, cast to the invoice types."""
    feed, _schema = read_csv_inferred(spark, csv_dir)
    return cast_invoice_types(feed)


INVOICE_TYPES = [
    ("invoice_no", "string"), ("stock_code", "string"), ("description", "string"),
    ("quantity", "int"), ("invoice_date", "timestamp"), ("unit_price", "double"),
    ("customer_id", "bigint"), ("country", "string"), ("arrived_at", "timestamp"),
]


def cast_invoice_types(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in INVOICE_TYPES])


# --- Reference SQL (DuckDB dialect) over the same tables, used by the tests -----------------------

# Exact line cost in cents-precise decimals.
_COST = "CAST(unit_price AS DECIMAL(18,2)) * CAST(quantity AS DECIMAL(12,0))"

DAILY_SPEND_SQL = f"""
SELECT customer_id,
       date_trunc('day', invoice_date AT TIME ZONE 'UTC') AS window_start,
       date_trunc('day', invoice_date AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS window_end,
       CAST(SUM({_COST}) AS DOUBLE) AS total_cost
FROM invoice_lines
GROUP BY 1, 2, 3
"""

LINE_COST_SQL = f"""
SELECT customer_id, CAST({_COST} AS DOUBLE) AS total_cost, invoice_date AT TIME ZONE 'UTC' AS invoice_date
FROM invoice_lines
"""

PROJECTED_COLUMNS_SQL = """
SELECT customer_id, invoice_date AT TIME ZONE 'UTC' AS invoice_date, CAST(quantity AS DOUBLE) AS quantity, unit_price
FROM invoice_lines
"""

TOP_LINE_COSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c DESC, invoice_no, stock_code, arrived_at, customer_id NULLS LAST) AS INTEGER) AS rank,
       invoice_no, stock_code, customer_id, invoice_date AT TIME ZONE 'UTC' AS invoice_date, quantity, unit_price,
       CAST(c AS DOUBLE) AS line_cost
FROM (SELECT *, {_COST} AS c FROM invoice_lines WHERE unit_price IS NOT NULL)
QUALIFY rank <= 10
"""

RANKED_DAILY_SPEND_SQL = f"""
SELECT row_number() OVER (ORDER BY total_cost DESC NULLS LAST, customer_id ASC NULLS LAST, window_start) AS pos,
       customer_id, window_start, window_end, total_cost
FROM ({DAILY_SPEND_SQL})
"""

DAILY_TOP_CUSTOMERS_SQL = f"""
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY total_cost DESC, customer_id ASC NULLS LAST) AS INTEGER) AS pos,
       customer_id, total_cost
FROM ({DAILY_SPEND_SQL})
WHERE total_cost IS NOT NULL
QUALIFY pos <= 3
"""

COUNTRY_SPEND_SQL = f"""
SELECT country, CAST(date_trunc('month', invoice_date AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS line_share, CAST(SUM({_COST}) AS DOUBLE) AS total_cost
FROM invoice_lines GROUP BY 1, 2
"""

CUSTOMER_SCORES_SQL = f"""
WITH c AS (
  SELECT customer_id, max(invoice_date) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS last,
         count(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS invoices, coalesce(SUM({_COST}), 0) AS spend
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1),
v AS (
  SELECT *, CAST(date_diff('day', last AT TIME ZONE 'UTC', (SELECT max(invoice_date) FROM invoice_lines) AT TIME ZONE 'UTC')
                 AS INTEGER) AS recency_days
  FROM c WHERE invoices > 0)
SELECT customer_id, recency_days, invoices, CAST(spend AS DOUBLE) AS spend,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m_score
FROM v
"""

QUALITY_CHECKS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
         count(*) FILTER (WHERE unit_price IS NULL) AS null_price,
         count(*) FILTER (WHERE unit_price = 0) AS zero_price,
         count(*) FILTER (WHERE unit_price < 0) AS negative_price,
         count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancellation,
         count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
         count(*) FILTER (WHERE arrived_at > invoice_date + INTERVAL 24 HOUR) AS late,
         count(*) FILTER (WHERE description IS NULL OR trim(description, ' ') = '') AS blank_description,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS repeated
  FROM invoice_lines)
SELECT "check", CAST(n AS BIGINT) AS n FROM c
UNPIVOT (n FOR "check" IN (null_customer, null_price, zero_price, negative_price, cancellation,
                            negative_quantity, late, blank_description, repeated))
"""

BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
           WHERE invoice_no NOT LIKE 'C%' AND regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]?')),
     n AS (SELECT stock_code, count(*) AS n FROM i GROUP BY 1),
     p AS (SELECT a.stock_code, b.stock_code AS other_code, count(*) AS together
           FROM i a JOIN i b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY 1, 2),
     o AS (SELECT p.*, together / (a.n + b.n - together) AS overlap
           FROM p JOIN n a ON a.stock_code = p.stock_code JOIN n b ON b.stock_code = p.other_code)
SELECT stock_code, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY overlap DESC, other_code) AS INTEGER) AS rank,
       other_code, together, overlap
FROM o QUALIFY rank <= 5
"""

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date AT TIME ZONE 'UTC') AS DATE) AS month
           FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')),
     f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
     g AS (SELECT *, unnest(range(0, 1 + date_diff('month', cohort_month, (SELECT max(month) FROM m)))) AS months_since FROM s),
     a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active
           FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_month, months_since)
"""

RETURNED_PURCHASES_SQL = """
WITH r AS (SELECT DISTINCT invoice_no, customer_id, stock_code, invoice_date FROM invoice_lines
           WHERE customer_id IS NOT NULL AND starts_with(invoice_no, 'C')),
     p AS (SELECT customer_id, stock_code, invoice_date, min(invoice_no) AS purchase_no FROM invoice_lines
           WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') GROUP BY 1, 2, 3)
SELECT r.invoice_no, r.customer_id, r.stock_code, r.invoice_date AT TIME ZONE 'UTC' AS returned_at,
       p.invoice_date AT TIME ZONE 'UTC' AS purchased_at, p.purchase_no,
       CAST(date_diff('day', p.invoice_date AT TIME ZONE 'UTC', r.invoice_date AT TIME ZONE 'UTC') AS INTEGER) AS days_kept
FROM r ASOF LEFT JOIN p ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code AND r.invoice_date >= p.invoice_date
"""
