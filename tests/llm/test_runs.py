from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm.runs import collapse_runs, find_runs
from tests.llm.odd_rows import no_documents, odd_documents


def all_runs(codes, min_repeats=4, min_words=6):
    """Every run, by trying each period at each start."""
    n, found = len(codes), {}
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and codes[end] == codes[end + period]:
                end += 1
            if end + period - start >= max(min_words, min_repeats * period):
                found.setdefault((start, end + period - start), period)  # the shortest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("min_repeats", [3, 4, 5])
def test_runs_equal_those_of_trying_every_period(min_repeats):
    rng = random.Random(min_repeats)
    for _ in range(400):
        codes = []
        while len(codes) < rng.randrange(1, 150):
            part = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 14))]
            codes += part * rng.choice([1, 1, 2, 5, 7]) + part[:rng.randrange(len(part) + 1)]
        assert find_runs(np.array(codes), min_repeats) == all_runs(codes, min_repeats)


def test_texts_keep_the_first_period_of_each_run(spark):
    text = "so buy now\tbuy now buy  now buy now then ha ha ha ha ha ha end"  # made up for the test
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in row["runs"]] == [(1, 8, 2), (10, 6, 1)]
    assert row["collapsed"] == "so buy now then ha end"


def test_odd_rows_and_an_empty_table(spark):
    rows = collapse_runs(odd_documents(spark)).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11
    assert [tuple(run) for run in by_id[8]["runs"]] == [(0, 30_000, 1)]
    assert by_id[8]["collapsed"] == "long"
    assert [by_id[i]["collapsed"] for i in (3, 4, 5, 6)] == ["", "", "", "one"]
    assert collapse_runs(no_documents(spark)).count() == 0
