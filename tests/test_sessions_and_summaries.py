"""Buying sessions of a stopped and resumed stream, and periods answered from stored day summaries, on made-up or given lines."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from quarry.operators.summaries import day_summaries, period_summaries
from quarry.plans import retail

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def sessions_of(lines):
    """Sessions by plain sorting of each customer's lines."""
    found = []
    for customer in {r[6] for r in lines} - {None}:
        own = sorted((r for r in lines if r[6] == customer and r[8] - r[4] <= dt.timedelta(days=30)), key=lambda r: r[4])
        for row in own:
            if not found or found[-1][0] != customer or row[4] - found[-1][2] > dt.timedelta(hours=24):
                found.append([customer, row[4], row[4], 0, None])
            last = found[-1]
            last[2], last[3] = row[4], last[3] + 1
            if row[5] is not None:
                last[4] = round((last[4] or 0) + row[5] * row[3], 2)
    return sorted(map(tuple, found))


def test_periods_from_day_summaries_keep_their_error_bounds(spark, sf001, duck001):
    exact = duck001.execute(f"""
        WITH d AS ({retail.DAILY_SPEND_SQL}), p AS (SELECT unnest(['week', 'month']) AS period)
        SELECT period, CAST(date_trunc(period, window_start) AS DATE) AS period_start,
               list(total_cost ORDER BY total_cost) FILTER (WHERE total_cost IS NOT NULL) AS costs, count(DISTINCT customer_id) AS customers
        FROM d, p GROUP BY 1, 2""").fetchall()
    found = {(r["period"], r["period_start"]): r for r in retail.spend_period_summaries(spark, sf001).collect()}
    assert len(found) == len(exact)
    for period, start, costs, customers in exact:
        row = found[period, start]
        assert row["n"] == len(costs) and abs(row["customers"] - customers) <= 0.05 * customers
        for name, q in (("p50", .5), ("p90", .9), ("p99", .99)):
            value, slack = row[name], 0.01 * len(costs) + 1
            first, last = bisect.bisect_left(costs, value) + 1, bisect.bisect_right(costs, value)
            assert first <= last and first - slack <= q * len(costs) <= last + slack
