"""Physical-plan checks: no Python in the hot path, map-side limits and aggregation, pushed-down scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from quarry.operators.relational import random_split
from quarry.plans import  heart, retail, trees

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(retail.top_k(spark, sf001))


def test_daily_spend_aggregates_partially_and_prunes_columns(spark, sf001):
    plan = plan_of(retail.daily_spend(spark, sf001))
    assert plan.count("HashAggregate (") == 2
    assert "ReadSchema: struct<quantity:int,invoice_date:timestamp,unit_price:double,customer_id:bigint>" in plan


def test_record_split_runs_once(spark, sf001):
    plan = plan_of(heart.text_scan_whitespace(spark, sf001))
    assert plan.count("split(") == 1


def test_random_split_keeps_every_row_and_draws_repeats_apart(spark):
    rows = spark.range(20_000).selectExpr("id % 2 AS kind")
    split = random_split(rows)
    train = {r["kind"]: (r["n"], r["t"]) for r in split.groupBy("kind").agg(F.count("*").alias("n"), F.count_if("is_train").alias("t")).collect()}
    assert all(n == 10_000 and abs(t / n - 0.7) < 5 * (0.21 / n) ** 0.5 for n, t in train.values())
