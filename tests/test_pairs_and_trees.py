"""Baskets, nearest neighbours, suggestions and decision trees against brute force on small random rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.baskets import closest_items, shared_baskets
from quarry.operators.decision_tree import grow_tree
from quarry.operators.nearest import holdout_accuracy, nearest


def test_large_baskets_are_split_without_losing_pairs(spark):
    rng = random.Random(2)
    baskets = {b: set(rng.sample(range(60), rng.choice([1, 2, 5, 40]))) for b in range(25)}
    rows = [(b, f"{i:02}") for b, items in baskets.items() for i in items]
    expected = Counter((f"{x:02}", f"{y:02}") for items in baskets.values() for x in items for y in items if x < y)
    table = spark.createDataFrame(rows, "basket int, item string")
    for part_items in (4, 256):
        assert {(r["item"], r["other"]): r["together"] for r in shared_baskets(table, part_items).collect()} == expected
    messy = table.unionByName(table).unionByName(spark.createDataFrame([(None, "00"), (1, None)], table.schema))
    assert closest_items(messy, 3, 4).collect() and not closest_items(table.limit(0), 3).collect()


@pytest.mark.parametrize("few_queries", [0, 30])
def test_neighbours_equal_those_of_comparing_all_rows(spark, few_queries):
    rng = random.Random(3)
    spots = [(rng.choice([rng.gauss(0, 1), float(round(rng.gauss(0, 3))), -0.0]), rng.choice([5.0, rng.uniform(0, 1000)])) for _ in range(150)]
    train = [(i // 2, *rng.choice(spots), i % 3) for i in range(300)] + [(999, 1e7, -1e7, 1)]  # a remote row
    asked = [*spots[:60], (1e7, 5.0), (0.0, 5.0)]
    found = nearest(spark.createDataFrame(asked, "x double, y double"),
                    spark.createDataFrame(train, "id int, x double, y double, label int"), ["x", "y"], 3, "id", ["label"], few_queries)
    got = {}
    for r in found.orderBy("rank").collect():
        got.setdefault((r["x"], r["y"]), []).append((r["distance"], r["id"]))
    for x, y in asked:
        best = sorted((math.sqrt((x - a) * (x - a) + (y - b) * (y - b)), i) for i, a, b, _ in train)[:3]
        assert got[x + 0.0, y] == best
    assert len(got) == len({(x + 0.0, y) for x, y in asked})


def test_holdout_without_one_side(spark):
    rows = spark.createDataFrame([(1, 1.0, 0), (2, float("nan"), 1), (3, None, 1), (4, float("inf"), 1)], "id int, x double, label int")
    assert tuple(holdout_accuracy(rows, F.lit(True), ["x"], 3, "id", "label").first()) == (1, 0, 0, None)
    assert tuple(holdout_accuracy(rows, F.lit(False), ["x"], 3, "id", "label").first()) == (0, 1, 0, 0.0)


def entropy(rows):
    share = sum(y for *_, y in rows) / len(rows)
    return 0.0 if share in (0, 1) else -share * math.log2(share) - (1 - share) * math.log2(1 - share)


def branches(rows, names, path=()):
    """All nodes below ``path`` by plain recursion."""
    gains = {}
    for name, at in names.items():
        parts = {v: [r for r in rows if r[at] == v] for v in {r[at] for r in rows}}
        gains[name] = entropy(rows) - sum(len(p) * entropy(p) for p in parts.values()) / len(rows)
    most = max(gains.values(), default=0)
    split = min(name for name in gains if gains[name] > most - 1e-9) if most > 1e-9 else None
    yield "/".join(path), len(rows), sum(y for *_, y in rows), split
    if split:
        rest = {name: at for name, at in names.items() if name != split}
        for value in {r[names[split]] for r in rows}:
            step = f"{split} is null" if value is None else f"{split}={value}"
            yield from branches([r for r in rows if r[names[split]] == value], rest, (*path, step))


@pytest.mark.parametrize("seed", range(3))
def test_tree_equals_plain_recursion(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(200):
        a, b = rng.choice(["x", "y", None, "x/b=1"]), rng.choice(["1", "2"])
        rows.append((a, b, b if seed == 1 else rng.choice(["u", None]), int(rng.random() < (.9 if (a == "x") == (b == "1") else .2))))
    table = spark.createDataFrame(rows, "a string, b string, c string, y int")
    found = grow_tree(table, ["c", "b", "a"], F.col("y") == 1).collect()
    assert sorted((r["path"], r["n"], r["n_pos"], r["split_on"]) for r in found) == sorted(
        branches(rows, {"a": 0, "b": 1, "c": 2}), key=lambda node: node[:3])
    assert all(r["positive"] == (2 * r["n_pos"] >= r["n"]) and (r["gain"] is None) == (r["split_on"] is None) for r in found)


def test_tree_of_an_empty_table_is_a_root(spark):
    row = grow_tree(spark.createDataFrame([], "a string, y int"), ["a"], F.col("y") == 1).collect()
    assert [tuple(r) for r in row] == [("", 0, 0, None, None, True)]
