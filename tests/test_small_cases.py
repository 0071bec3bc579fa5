"""Small hand-checked inputs with known answers, one test per operator family.

The rows are small textbook examples; expected values were derived independently
(closed form or a second engine) and are compared with an absolute tolerance of 1e-6.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import split_single_space
from quarry.operators import entropy, graph, models, neighbors, stats
from quarry.operators.entropy import Split
from quarry.plans import members

TOL = 1e-6

TREES = [
    (1, 3, 1, 1, 1, 0.10), (2, 4, 2, 1, 1, 0.10), (2, 2, 2, 1, 1, 0.20), (1, 3, 4, 1, 1, 0.20),
    (1, 3, 1, 1, 1, 0.20), (2, 1, 1, 0, 1, 0.15), (2, 3, 3, 0, 0, 0.25), (6, 2, 3, 0, 0, 0.40),
    (5, 3, 3, 0, 0, 0.30), (6, 4, 4, 0, 0, 0.45),
]


@pytest.fixture(scope="module")
def trees(spark):
    rows = [(i, float(a), float(b), float(c), float(t), k, y) for i, (a, b, c, t, k, y) in enumerate(TREES)]
    return spark.createDataFrame(rows, "sample_id long, x1 double, x2 double, x3 double, treetype double, "
                                       "category int, y double")


def test_simple_regressions_per_feature(trees):
    got = {r["feature"]: r for r in stats.regression_per_feature(
        trees, ["x1", "x2", "x3", "treetype"], "y").collect()}
    expected = {
        "x1": (0.051064, 0.092021, 0.098043, 0.027207, 0.884746, 27.779762, 0.782775, 0.073276, 0.029828),
        "x2": (0.015789, 0.190789, 0.001895, 0.123355, 0.122994, 82.935046, 0.015128, 0.077907, 0.016860),
        "x3": (0.069355, 0.068548, 0.059645, 0.065605, 0.690079, 46.363646, 0.476209, 0.092857, 0.012143),
        "treetype": (-0.15, 0.31, 0.05625, 0.069, -0.670151, 132.078688, 0.449102, 0.16, 0.155),
    }
    for f, (slope, icpt, ssr, sse, r, angle, r2, b0, off) in expected.items():
        g = got[f]
        assert g["sst"] == pytest.approx(0.12525, abs=TOL)
        for name, want in [("slope", slope), ("intercept", icpt), ("ssr", ssr), ("sse", sse), ("r", r),
                           ("angle", angle), ("r2", r2), ("origin_slope", b0), ("origin_offset", off)]:
            assert g[name] == pytest.approx(want, abs=TOL), (f, name)
        assert g["rmse"] == pytest.approx(math.sqrt(sse / 10), abs=TOL)


def test_multiple_regression(spark, trees):
    model = models.fit_linear(trees, ["x1", "x2", "x3", "treetype"], "y")
    coef = model.coefficients.toArray()
    for got, want in zip(coef, [0.038841, -0.007031, 0.032549, -0.012394], strict=True):
        assert got == pytest.approx(want, abs=TOL)
    assert model.intercept == pytest.approx(0.074013, abs=TOL)
    assert model.summary.rootMeanSquaredError == pytest.approx(0.043451, abs=TOL)
    assert model.summary.r2 == pytest.approx(0.849266, abs=TOL)


def test_centroids_and_midpoint(trees):
    rows = {r["category"]: r for r in stats.centroids(trees, "category", ["x1", "x2", "x3", "y"]).collect()}
    assert [rows[None][c] for c in ["mean_x1", "mean_x2", "mean_x3", "mean_y"]] == pytest.approx(
        [2.8, 2.8, 2.4, 0.235], abs=TOL)
    assert [rows[1][c] for c in ["mean_x1", "mean_x2", "mean_x3", "mean_y"]] == pytest.approx(
        [1.5, 2.666667, 1.833333, 0.158333], abs=TOL)
    assert [rows[0][c] for c in ["mean_x1", "mean_x2", "mean_x3", "mean_y"]] == pytest.approx(
        [4.75, 3, 3.25, 0.35], abs=TOL)
    mid = stats.centroid_midpoint(trees, "category", 1, 0, ["x1", "x2", "x3"]).first()
    assert list(mid) == pytest.approx([3.125, 2.833333, 2.541667], abs=TOL)


def test_empty_class_gives_null_midpoint(trees):
    none = trees.where(F.col("x1") > 100)
    mid = stats.centroid_midpoint(none, "category", 1, 0, ["x1", "x2", "x3"]).first()
    assert list(mid) == [None, None, None]


def test_constant_column_gives_null_slope(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    r = stats.simple_regression(df, "x", "y").first()
    assert r["slope"] is None and r["r"] is None and r["angle"] is None


PEOPLE = [(0, 35, 35, 3, 1), (1, 22, 50, 2, 0), (2, 64, 200, 1, 0), (3, 59, 170, 1, 0), (4, 25, 40, 4, 1)]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([(i, float(a), float(b), float(c), k) for i, a, b, c, k in PEOPLE],
                                 "holder_id long, age double, income double, cards double, label int")


@pytest.fixture(scope="module")
def query(spark):
    return spark.createDataFrame([(100, 37.0, 50.0, 2.0)], "prospect_id long, age double, income double, cards double")


def test_knn_and_vote(people, query):
    d = neighbors.distance_pairs(people, query, ["age", "income", "cards"])
    dist = {r["holder_id"]: r["distance"] for r in d.collect()}
    assert [dist[i] for i in range(5)] == pytest.approx([15.165751, 15.0, 152.413910, 122.004098, 15.748016],
                                                        abs=TOL)
    near = neighbors.k_nearest(d, 3).orderBy("rank").collect()
    assert [r["holder_id"] for r in near] == [1, 0, 4]
    vote = neighbors.majority_vote(neighbors.k_nearest(d, 3)).first()
    assert (vote["label"], vote["votes"]) == (1, 2)


def test_inverse_distance_vote_ignores_exact_match(spark, people, query):
    w = neighbors.inverse_distance_weights(neighbors.distance_pairs(people, query, ["age", "income", "cards"]))
    shares = {r["holder_id"]: r["share"] for r in w.collect()}
    assert [shares[i] for i in range(5)] == pytest.approx([0.336135, 0.343605, 0.003328, 0.005194, 0.311738],
                                                          abs=TOL)
    twin = spark.createDataFrame([(9, 37.0, 50.0, 2.0, 0)], people.schema)
    for train in (people, people.unionByName(twin)):
        v = neighbors.weighted_vote(neighbors.distance_pairs(train, query, ["age", "income", "cards"]), query).first()
        assert v["share_yes"] == pytest.approx(0.647873, abs=TOL)
        assert v["share_no"] == pytest.approx(0.352127, abs=TOL)
        assert v["prediction"] == 1


def test_prospect_with_null_feature_predicts_one(spark, people):
    q = spark.createDataFrame([(7, 30.0, None, 2.0)], "prospect_id long, age double, income double, cards double")
    v = neighbors.weighted_vote(neighbors.distance_pairs(people, q, ["age", "income", "cards"]), q).first()
    assert (v["share_yes"], v["share_no"], v["prediction"]) == (None, None, 1)


FIGURES = ([("square", "rectangle", "white", "Y")] * 4 + [("square", "rectangle", "grey", "Y")]
           + [("circle", "rectangle", "white", "N")] + [("circle", "ellipse", "white", "Y")] * 2
           + [("square", "ellipse", "white", "N")] * 3 + [("square", "ellipse", "grey", "N")])


def test_information_gains(spark):
    df = spark.createDataFrame(FIGURES, "head string, body string, color string, label string")
    pos = F.col("label") == "Y"
    splits = [Split("head", (), ("head",)), Split("body", (), ("body",)), Split("color", (), ("color",)),
              Split("head after body", ("body",), ("body", "head")),
              Split("color after body", ("body",), ("body", "color"))]
    got = {r["split"]: r for r in entropy.split_gains(df, pos, splits).collect()}
    assert got["head"]["entropy_before"] == pytest.approx(0.979869, abs=TOL)
    assert got["head"]["gain"] == pytest.approx(0.006988, abs=TOL)
    assert got["body"]["gain"] == pytest.approx(0.195710, abs=TOL)
    assert got["color"]["gain"] == pytest.approx(0.004077, abs=TOL)
    assert got["head after body"]["entropy_before"] == pytest.approx(0.784159, abs=TOL)
    assert got["head after body"]["gain"] == pytest.approx(0.784159, abs=TOL)
    for r in got.values():
        assert -TOL <= r["gain"] <= r["entropy_before"] + TOL


def test_residence_gain_and_entropy_edges(spark):
    rows = ([("own", 1)] * 1 + [("own", 0)] * 7 + [("rent", 1)] * 6 + [("rent", 0)] * 4
            + [("other", 1)] * 7 + [("other", 0)] * 5)
    df = spark.createDataFrame(rows, "residence string, churn int")
    g = entropy.information_gain(df, "residence", F.col("churn") == 1).first()
    assert (g["entropy_before"], g["entropy_after"], g["gain"]) == pytest.approx(
        (0.996792, 0.860548, 0.136243), abs=TOL)
    seg = entropy.segment_entropy(df, "residence", F.col("churn") == 1).collect()
    assert sum(r["weight"] for r in seg) == pytest.approx(1.0)
    thirty = spark.createDataFrame([(1,)] * 29 + [(0,)], "y int")
    assert entropy.label_entropy(thirty, F.col("y") == 1).first()["entropy"] == pytest.approx(0.210842, abs=TOL)
    pure = spark.createDataFrame([(1,)] * 3, "y int")
    assert entropy.label_entropy(pure, F.col("y") == 1).first()["entropy"] == 0.0
    empty = pure.where("y > 5")
    assert entropy.label_entropy(empty, F.col("y") == 1).first()["entropy"] == 0.0


DOCS = [(0, "now is the only time there now is"), (1, "time runs slower with faster runs"),
        (2, "a clock runs slower and slower")]


def _graph(spark, edges):
    v = spark.createDataFrame([("a", "Alice", 34), ("b", "Bob", 68), ("c", "Charlie", 55)],
                              "id string, name string, age int")
    e = spark.createDataFrame(edges, "src string, dst string, relationship string")
    return v, e


def test_pagerank_and_motifs(spark):
    v, e = _graph(spark, [("a", "b", "friend"), ("b", "c", "follow"), ("c", "b", "follow")])
    ranks = {r["id"]: r["rank"] for r in graph.pagerank(v, e).collect()}
    assert [ranks[k] for k in "abc"] == pytest.approx([0.01, 1.090589, 1.899411], abs=TOL)
    assert sum(ranks.values()) == pytest.approx(3.0)
    paths = {(r["x"], r["y"], r["z"]): r["paths"] for r in graph.two_hop_paths(v, e).collect()}
    assert set(paths) == {("a", "b", "c"), ("b", "c", "b"), ("c", "b", "c")}
    younger = graph.two_hop_paths(v, e, F.col("x_age") < F.col("y_age")).collect()
    assert {(r["x"], r["y"], r["z"]) for r in younger} == {("a", "b", "c"), ("c", "b", "c")}
    mutual = graph.mutual_pairs(v, e, F.col("b_age") > 30).collect()
    assert {(r["a"], r["b"]) for r in mutual} == {("b", "c"), ("c", "b")}
    deg = {r["id"]: r["in_degree"] for r in graph.in_degrees(e).collect()}
    assert deg == {"b": 2, "c": 1}


def test_pagerank_salting_hot_sources_changes_nothing(spark):
    # A made-up star: vertex 0 links to every other vertex, plus a ring, so 0 is a hot source.
    n = 60
    v = spark.createDataFrame([(i, 30) for i in range(n)], "id long, age int")
    rows = [(0, j, "follow") for j in range(1, n)] + [(j, (j % (n - 1)) + 1, "friend") for j in range(1, n)]
    e = spark.createDataFrame(rows, "src long, dst long, relationship string")
    plain = {r["id"]: r["rank"] for r in graph.pagerank(v, e).collect()}
    salted = {r["id"]: r["rank"] for r in graph.pagerank(v, e, salt_buckets=4, hot_fraction=0.2,
                                                           min_hot_edges=5).collect()}
    assert set(plain) == set(salted)
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], abs=1e-9)


def test_pagerank_with_sink(spark):
    v, e = _graph(spark, [("a", "b", "friend"), ("b", "c", "follow")])
    ranks = {r["id"]: r["rank"] for r in graph.pagerank(v, e).collect()}
    assert [ranks[k] for k in "abc"] == pytest.approx([0.503347, 1.001661, 1.494992], abs=TOL)


def test_logistic_closed_form_and_auc(spark):
    rows = ([(1.0, 30.0, 1.0)] * 1 + [(1.0, 30.0, 0.0)] * 3 + [(1.0, 40.0, 1.0)] * 2 + [(1.0, 40.0, 0.0)] * 3
            + [(2.0, 60.0, 1.0)] * 5 + [(2.0, 60.0, 0.0)] * 1)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_no long, group double, age double, "
                                                                       "label double")
    m = models.fit_logistic(df, ["group", "age"], "label")
    assert list(m.coefficients.toArray()) == pytest.approx([math.log(15 / 8), math.log(2) / 10], abs=1e-5)
    assert m.intercept == pytest.approx(-math.log(45), abs=1e-5)
    scored = models.logistic_scores(m, df, ["group", "age"], ["line_no"], "label")
    assert models.roc_auc(scored, "label", "prediction") == pytest.approx(0.741071, abs=TOL)
    assert models.roc_auc(scored, "label", "probability") == pytest.approx(0.767857, abs=TOL)
    index = {r["label"]: r["index"] for r in models.frequency_index(df, "label").collect()}
    assert index == {1.0: 0, 0.0: 1}


def test_single_space_split_cases(spark):
    cases = {"a b": ["a", "b"], "a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], "   ": []}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r["value"]: r["w"] for r in df.select("value", split_single_space("value").alias("w")).collect()}
    assert got == cases


def test_global_positions_are_dense_across_partitions(spark):
    from quarry.operators.ordering import with_global_position
    rows = [(i, f"t{i % 37:03d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, text string").repartition(9)
    got = with_global_position(df, [F.col("text").asc(), F.col("id").asc()], "pos").collect()
    by_pos = sorted(got, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(1, 2001))
    assert [(r["text"], r["id"]) for r in by_pos] == sorted((t, i) for i, t in rows)


def test_global_positions_of_wide_rows_without_partition_coalescing(spark):
    from quarry.operators.ordering import with_global_position
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        df = spark.range(200_000).selectExpr("id", "hash(id) % 5000 AS amount", "repeat('x', 20) AS extra")
        got = with_global_position(df, [F.col("amount").desc(), F.col("id").asc()], "pos")
        low, high, distinct = got.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()
        assert (low, high, distinct) == (1, 200_000, 200_000)
    finally:
        spark.conf.unset(name)


def test_information_gain_of_an_empty_table_is_one_row(spark):
    from quarry.operators.entropy import information_gain
    empty = spark.createDataFrame([], "colour string, label string")
    assert [tuple(r) for r in information_gain(empty, "colour", F.col("label") == "Y").collect()] == [(0.0, 0.0, 0.0)]


def test_query_side_over_the_broadcast_bound_is_chunked(spark, people):
    queries = spark.createDataFrame([(100 + i, 30.0 + i, 40.0 + i, 2.0) for i in range(7)],
                                    "prospect_id long, age double, income double, cards double")
    h = people.select("holder_id", "label", *[F.col(c).alias(f"h_{c}") for c in ["age", "income", "cards"]])
    one = neighbors.pair_with_queries(h, queries, "prospect_id", max_broadcast=100)
    chunked = neighbors.pair_with_queries(h, queries, "prospect_id", max_broadcast=2)
    key = lambda r: (r["prospect_id"], r["holder_id"])
    assert sorted(map(key, chunked.collect())) == sorted(map(key, one.collect()))
    assert chunked.count() == 7 * 5


def test_salted_join_matches_plain_join(spark):
    from quarry.operators.skew import salted_join
    # A key holding most rows on the big side, plus cold keys and a key missing on one side.
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 5), (3, 6), (4, 7)], "k int, a int")
    small = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (5, 50)], "k int, b int")
    salted = salted_join(big, small, ["k"], buckets=4, hot_fraction=0.1, min_rows=10)
    plain = big.join(small, "k")
    key = lambda r: (r["k"], r["a"], r["b"])
    assert sorted(map(key, salted.collect())) == sorted(map(key, plain.collect()))


def test_friend_groups_match_a_walk_over_the_links(spark, sf0001):
    groups = {r["member_id"]: (r["group_id"], r["group_size"]) for r in members.friend_groups(spark, sf0001).collect()}
    near = {member: {member} for member in groups}
    for link in spark.read.parquet(f"{sf0001}/member_links.parquet").where("relationship = 'friend'").collect():
        if link["src"] in near and link["dst"] in near:
            near[link["src"]].add(link["dst"])
            near[link["dst"]].add(link["src"])
    left = set(near)
    while left:
        group, edge = set(), {min(left)}
        while edge:
            group |= edge
            edge = set().union(*(near[member] for member in edge)) - group
        assert all(groups[member] == (min(group), len(group)) for member in group)
        left -= group
