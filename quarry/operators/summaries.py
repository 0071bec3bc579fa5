"""Daily spend kept as one small summary per day, from which longer periods are answered.

A day's summary holds the number of customer totals, a quantile sketch of them
and a sketch of the customers seen. Sketches merge, so weeks and months need a
few kilobytes per day instead of the invoice lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_cost
from quarry.functions.time import utc_day

QUANTILE_K = 2000  # ranks are off by about 0.2 %
CUSTOMER_BITS = 14  # customer numbers are off by about 0.8 %
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def day_summaries(lines: DataFrame) -> DataFrame:
    """One row per UTC day of ``invoice_date``: ``day``, ``n``, and the sketches ``spend`` and ``buyers``.

    ``n`` and ``spend`` cover the totals per customer that aren't null; lines without a customer make one total.
    """
    totals = lines.groupBy(utc_day(F.col("invoice_date")).alias("day"), "customer_id").agg(
        F.sum(exact_cost("unit_price", "quantity")).cast("double").alias("total"))
    return totals.groupBy("day").agg(
        F.count("total").alias("n"), F.kll_sketch_agg_double("total", QUANTILE_K).alias("spend"),
        F.hll_sketch_agg("customer_id", CUSTOMER_BITS).alias("buyers"))


def period_summaries(days: DataFrame) -> DataFrame:
    """Weeks (from Monday) and months merged from day summaries: count, quantiles and number of customers."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start"))
                                  for p in ("week", "month")]))
    merged = days.select("n", "spend", "buyers", periods.alias("p")).groupBy("p.period", "p.period_start").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("spend").alias("spend"), F.hll_union_agg("buyers").alias("buyers"))
    return merged.select(
        "period", "period_start", "n",
        *[F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("spend", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
        F.hll_sketch_estimate("buyers").alias("customers"))
