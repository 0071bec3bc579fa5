"""Property-graph analysis on two DataFrames: vertices (id, attributes) and edges (src, dst, relationship).

Motifs are joins: an edge table joined to itself on the shared vertex and to
the vertex table for attributes. Repeated edges are first collapsed to
(src, dst, multiplicity) with a map-side-combined aggregation, so a hub with
many parallel edges costs one row per distinct neighbour, and path counts are
products of multiplicities. The two-hop join output is already unique per
(x, y, z), so no aggregation follows it.

PageRank iterates a join and a grouped sum for a fixed number of rounds and
cuts the lineage with reliable checkpoints in the shared checkpoint folder.

Hub vertices make some keys hot. Where both join sides can be large for a hot
key (the two-hop self-join, PageRank's edge-rank join) the hot keys are salted
explicitly. Joins of edges with the vertex table (one row per key) are left to
adaptive execution's skew-join handling, which splits an oversized edge
partition and repeats the single vertex row for each piece; grouped counts and
sums per vertex combine map-side and need neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.skew import DEFAULT_BUCKETS, DEFAULT_HOT_FRACTION, hot_keys, salted_join
from quarry.session import checkpoint_root


def member_edges(vertices: DataFrame, edges: DataFrame, vid: str = "id") -> DataFrame:
    """Edges whose two endpoints are vertices (left semi joins keep edge repeats)."""
    ids = vertices.select(F.col(vid).alias("_v"))
    return (edges.join(ids, edges["src"] == ids["_v"], "left_semi")
            .join(ids, edges["dst"] == ids["_v"], "left_semi"))


def edge_triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str], vid: str = "id") -> DataFrame:
    """Each edge with both endpoints' attributes; edges to non-vertices are left out."""
    src = vertices.select(F.col(vid).alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col(vid).alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return (edges.select("src", "dst", "relationship").join(src, "src").join(dst, "dst")
            .select("src", "dst", "relationship", *[f"src_{a}" for a in attrs], *[f"dst_{a}" for a in attrs]))


def count_where(edges: DataFrame, predicate: Column) -> DataFrame:
    return edges.where(predicate).agg(F.count(F.lit(1)).alias("n"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def min_attribute(vertices: DataFrame, attr: str, name: str) -> DataFrame:
    return vertices.agg(F.min(attr).alias(name))


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """(src, dst, m): parallel edges of any relationship collapsed to a count."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))


def two_hop_paths(vertices: DataFrame, edges: DataFrame, keep: Column | None = None,
                  vid: str = "id", attr: str = "age") -> DataFrame:
    """Paths x→y→z with path counts, over edges between vertices.

    ``keep`` may use x_attr, y_attr and z_attr (e.g. ``x_age < y_age``); it is
    applied as early as its columns allow.
    """
    va = vertices.select(F.col(vid).alias("_id"), F.col(attr).alias("_a"))
    m = edge_multiplicity(member_edges(vertices, edges, vid))
    e1 = (m.join(va.select(F.col("_id").alias("src"), F.col("_a").alias(f"x_{attr}")), "src")
          .join(va.select(F.col("_id").alias("dst"), F.col("_a").alias(f"y_{attr}")), "dst")
          .select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("m").alias("m1"),
                  f"x_{attr}", f"y_{attr}"))
    e2 = m.select(F.col("src").alias("y"), F.col("dst").alias("z"), F.col("m").alias("m2"))
    # Widely followed vertices make y a hot key on the e1 side; split them over salted tasks.
    hot = hot_keys(edges.select(F.col("dst").alias("y")), ["y"])
    paths = salted_join(e1, e2, ["y"], hot=hot)
    if keep is not None:
        paths = paths.where(keep)
    return paths.select("x", "y", "z", (F.col("m1") * F.col("m2")).alias("paths"))


def suggestions(vertices: DataFrame, edges: DataFrame, relationship: str, k: int, vid: str = "id") -> DataFrame:
    """For each vertex the ``k`` others that most of the vertices it points at point at, too.

    Only edges of one ``relationship`` between different vertices lead on, each
    once. ``via`` counts the vertices in between. Whoever has an edge of any
    relationship from the vertex is left out; ties go to the smaller id. Widely
    followed vertices are hot in the middle of a path, so their followers are
    spread over salted tasks, where partial counts are added up first.
    """
    checkpoint_root(vertices.sparkSession)
    follows = member_edges(vertices, edges.where((F.col("relationship") == relationship) & (F.col("src") != F.col("dst")))
                           .select("src", "dst").distinct(), vid).checkpoint()
    first = follows.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    second = follows.select(F.col("src").alias("y"), F.col("dst").alias("z"))
    counts = (salted_join(first, second, ["y"], hot=hot_keys(first, ["y"])).where("x != z")
              .groupBy("x", "z").agg(F.count(F.lit(1)).alias("via")))
    linked = edges.select(F.col("src").alias("x"), F.col("dst").alias("z"))
    order = Window.partitionBy("x").orderBy(F.desc("via"), "z")
    return (counts.join(linked, ["x", "z"], "left_anti").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("x", "rank", "z", "via"))


def clustering(vertices: DataFrame, edges: DataFrame, vid: str = "id") -> DataFrame:
    """Neighbours and triangles of each vertex, and the share of its neighbours' pairs that are linked.

    Direction, repeats and self-loops don't matter. Each link points from the
    end with fewer neighbours to the other, so even a hub has only about as many
    outgoing links as the square root of all links, and each triangle is found once,
    from its end with the fewest neighbours.
    """
    checkpoint_root(vertices.sparkSession)
    ids = vertices.select(F.col(vid).alias("id")).distinct()
    links = member_edges(vertices, edges, vid).where("src != dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours")).checkpoint()
    a_end = degrees.select(F.col("id").alias("a"), F.struct("neighbours", "id").alias("a_end"))
    b_end = degrees.select(F.col("id").alias("b"), F.struct("neighbours", "id").alias("b_end"))
    pointed = links.join(a_end, "a").join(b_end, "b").select(
        F.least("a_end", "b_end").alias("low"), F.greatest("a_end", "b_end").alias("high")).checkpoint()
    one = pointed.select(F.col("low.id").alias("x"), F.col("high").alias("y"))
    two = pointed.select(F.col("low.id").alias("x"), F.col("high").alias("z"))
    closing = pointed.select(F.col("low.id").alias("y"), F.col("high.id").alias("z"))
    triangles = (one.join(two, "x").where("y < z").select("x", F.col("y.id").alias("y"), F.col("z.id").alias("z"))
                 .join(closing, ["y", "z"]).select(F.explode(F.array("x", "y", "z")).alias("id"))
                 .groupBy("id").agg(F.count("*").alias("triangles")))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (ids.join(degrees, "id", "left").join(triangles, "id", "left").fillna(0, ["neighbours", "triangles"])
            .withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs)))


def mutual_pairs(vertices: DataFrame, edges: DataFrame, keep: Column | None = None,
                 vid: str = "id", attr: str = "age") -> DataFrame:
    """Ordered pairs (a, b) with edges both ways; matches = m(a→b)·m(b→a)."""
    va = vertices.select(F.col(vid).alias("_id"), F.col(attr).alias("_a"))
    m = edge_multiplicity(member_edges(vertices, edges, vid))
    fwd = m.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("m").alias("m1"))
    back = m.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("m").alias("m2"))
    pairs = (fwd.join(back, ["a", "b"])
             .join(va.select(F.col("_id").alias("a"), F.col("_a").alias(f"a_{attr}")), "a")
             .join(va.select(F.col("_id").alias("b"), F.col("_a").alias(f"b_{attr}")), "b"))
    if keep is not None:
        pairs = pairs.where(keep)
    return pairs.select("a", "b", (F.col("m1") * F.col("m2")).alias("matches"))


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred: Column, edge_pred: Column):
    """Filter vertices and edges independently (edges may point at dropped vertices)."""
    return vertices.where(vertex_pred), edges.where(edge_pred)


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.01, rounds: int = 20,
             vid: str = "id", checkpoint_every: int = 5, salt_buckets: int = DEFAULT_BUCKETS,
             hot_fraction: float = DEFAULT_HOT_FRACTION, min_hot_edges: int = 10_000) -> DataFrame:
    """PageRank with every rank starting at 1 and r'(v) = reset + (1 − reset)·Σ r(u)·m(u,v)/out(u).

    Rank held by vertices without outgoing edges is not passed on. After the
    last round ranks are rescaled to sum to the vertex count.

    Edges are collapsed to weights m/out(u) once and kept partitioned by
    source in the shared checkpoint folder, like the ranks, so a round shuffles
    only the per-target partial sums; if there are hot sources, by (source,
    salt), and then the rank table is shuffled, too. A source with more than
    ``hot_fraction`` of the distinct edges (and ``min_hot_edges``) has its
    edges spread over ``salt_buckets`` salt values, and its rank row is copied
    once per salt in each round, so no task holds a hub's whole edge list.
    Targets need no salt: the per-target sum is combined map-side.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    # Vertex ids and weighted edges are computed once and kept in the shared checkpoint
    # folder: no round re-reads or re-deduplicates the sources.
    m = edge_multiplicity(member_edges(vertices, edges, vid))
    deg = m.groupBy("src").agg(F.sum("m").alias("out"), F.count(F.lit(1)).alias("d")).checkpoint(eager=True)
    total = deg.agg(F.sum("d")).first()[0] or 0
    threshold = max(min_hot_edges, int(total * hot_fraction))
    # The iteration is fixed-shape, so its partition count is sized once from the edge count:
    # about two million edges per partition, at least one per core, at most the shuffle setting.
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                max(spark.sparkContext.defaultParallelism, -(-total // 2_000_000)))
    v = vertices.select(F.col(vid).alias("id")).distinct().repartition(parts, "id").checkpoint(eager=True)
    salt = F.when(F.col("d") > threshold, F.pmod(F.xxhash64("dst"), F.lit(salt_buckets))).otherwise(F.lit(0))
    has_hot = not deg.where(F.col("d") > threshold).isEmpty()
    # Without hot sources the edges lie with their source's rank, which then needs no shuffle of its own.
    by = ["src", "salt"] if has_hot else ["src"]
    w = (m.join(deg, "src").select("src", salt.cast("int").alias("salt"), "dst",
                                   (F.col("m") / F.col("out")).alias("w"))
         .repartition(parts, *by).checkpoint(eager=True))
    # At most 1/hot_fraction sources can pass the threshold, so this table is bounded.
    hot = F.broadcast(deg.where(F.col("d") > threshold).select("src", F.lit(True).alias("_hot")))
    # A hot source's rank row goes to every salt value, any other source's to salt 0.
    salts = F.explode(F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                      .otherwise(F.array(F.lit(0))).cast("array<int>"))
    ranks = v.select("id", F.lit(1.0).alias("rank"))
    for i in range(1, rounds + 1):
        sources = ranks.withColumnRenamed("id", "src")
        if has_hot:
            sources = sources.join(hot, "src", "left").select("src", "rank", salts.alias("salt"))
        contrib = (w.join(sources, by)
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        ranks = v.join(contrib, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank"))
        if i % checkpoint_every == 0 or i == rounds:
            ranks = ranks.checkpoint(eager=True)
    stats = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    scale = (stats["n"] / stats["s"]) if stats["s"] else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))
