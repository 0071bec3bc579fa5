"""Sinks: a rerun into the same folder replaces the content instead of appending to it."""

from __future__ import annotations

import tempfile

from quarry.plans import members, trees


def test_parquet_sink_overwrites_on_rerun(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarry-sink-") + "/members"
    first = members.parquet_sink(spark, sf001, out).count()
    second = members.parquet_sink(spark, sf001, out)
    assert second.count() == first == spark.read.parquet(f"{sf001}/members.parquet").count()
    assert second.columns == ["member_id", "name"]


def test_regression_report_writes_scored_samples(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarry-scored-") + "/table"
    report = trees.multiple_regression_report(spark, trees.samples(spark, sf001), out).first()
    scored = spark.read.parquet(out)
    assert scored.count() == report["n"]
    assert abs(sum(r["residual"] for r in scored.collect())) < 1e-6 * report["n"]
