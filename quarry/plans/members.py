"""Member-graph jobs: edge triplets, degrees, PageRank, subgraphs and motifs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.components import components
from quarry.sources.parquet import write_and_read_back
from quarry.sources.tables import read_table
from quarry.session import work_dir

RESET = 0.01
ROUNDS = 20


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members").withColumnRenamed("member_id", "id")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_links")


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link between members with both endpoints' name and age."""
    return graph.edge_triplets(vertices(spark, data_dir), edges(spark, data_dir), ["name", "age"])


def graph_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of follow links."""
    return graph.count_where(edges(spark, data_dir), F.col("relationship") == "follow")


def graph_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming links per id."""
    return graph.in_degrees(edges(spark, data_dir))


def graph_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing links per id."""
    return graph.out_degrees(edges(spark, data_dir))


def graph_vertex_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest member age."""
    return graph.min_attribute(vertices(spark, data_dir), "age", "min_age")


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every member, reset 0.01, exactly 20 rounds."""
    return graph.pagerank(vertices(spark, data_dir), edges(spark, data_dir), RESET, ROUNDS)


def graph_pagerank_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k members with the highest PageRank, with names.

    ``orderBy().limit()`` is a per-task top-k followed by a merge of k rows per task.
    """
    v = vertices(spark, data_dir)
    ranks = graph.pagerank(v, edges(spark, data_dir), RESET, ROUNDS)
    top = (ranks.join(v.select("id", "name"), "id")
           .orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k))
    # k rows at most: a window over them is bounded by k.
    w = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "id", "name", "rank")


def _subgraph(spark: SparkSession, data_dir: str):
    return graph.subgraph(vertices(spark, data_dir), edges(spark, data_dir),
                          F.col("age") > 30, F.col("relationship") == "friend")


def member_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Up to k members for each member to follow, those followed by most of the members that it follows."""
    found = graph.suggestions(vertices(spark, data_dir), edges(spark, data_dir), "follow", k)
    return found.select(F.col("x").alias("member_id"), "rank", F.col("z").alias("suggested_id"), "via")


def graph_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the subgraph of members over 30 and friend links."""
    v, e = _subgraph(spark, data_dir)
    nv = v.agg(F.count(F.lit(1)).alias("vertices")).select("vertices", F.lit(None).cast("bigint").alias("edges"))
    ne = e.agg(F.count(F.lit(1)).alias("edges")).select(F.lit(None).cast("bigint").alias("vertices"), "edges")
    return nv.unionByName(ne).agg(F.max("vertices").alias("vertices"), F.max("edges").alias("edges"))


def graph_two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths x→y→z where x is younger than y."""
    return graph.two_hop_paths(vertices(spark, data_dir), edges(spark, data_dir),
                               keep=F.col("x_age") < F.col("y_age"))


def graph_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs linked both ways whose second member is over 30."""
    return graph.mutual_pairs(vertices(spark, data_dir), edges(spark, data_dir),
                              keep=F.col("b_age") > 30)


def graph_subgraph_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hop paths inside the subgraph of members over 30 and friend links."""
    v, e = _subgraph(spark, data_dir)
    return graph.two_hop_paths(v, e)


def friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members joined by chains of friend links: each member's group, named by its smallest id, and its size."""
    people = read_table(spark, data_dir, "members").select("member_id").distinct()
    links = read_table(spark, data_dir, "member_links").where("relationship = 'friend'")
    known = (links.join(people.withColumnRenamed("member_id", "src"), "src", "left_semi")
             .join(people.withColumnRenamed("member_id", "dst"), "dst", "left_semi"))
    roots = components(known.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    grouped = (people.join(roots, F.col("member_id") == F.col("node"), "left")
               .select("member_id", F.coalesce("root", "member_id").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("member_id", "group_id", "group_size")


def member_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each member's neighbours are linked with each other, over links of any kind."""
    return graph.clustering(vertices(spark, data_dir), edges(spark, data_dir)).withColumnRenamed("id", "member_id")


# --- Reference SQL (DuckDB dialect) over the same tables, used by the tests -----------------------

MEMBER_EDGES_SQL = """
SELECT l.* FROM member_links l
WHERE l.src IN (SELECT member_id FROM members) AND l.dst IN (SELECT member_id FROM members)
"""

EDGE_TRIPLETS_SQL = """
SELECT l.src, l.dst, l.relationship, s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
FROM member_links l JOIN members s ON s.member_id = l.src JOIN members d ON d.member_id = l.dst
"""

FOLLOW_COUNT_SQL = "SELECT count(*) AS n FROM member_links WHERE relationship = 'follow'"
IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM member_links GROUP BY dst"
OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM member_links GROUP BY src"
MIN_AGE_SQL = "SELECT min(age) AS min_age FROM members"

SUBGRAPH_COUNTS_SQL = """
SELECT (SELECT count(*) FROM members WHERE age > 30) AS vertices,
       (SELECT count(*) FROM member_links WHERE relationship = 'friend') AS edges
"""

TWO_HOP_YOUNGER_FIRST_SQL = f"""
WITH e AS ({MEMBER_EDGES_SQL})
SELECT e1.src AS x, e1.dst AS y, e2.dst AS z, count(*) AS paths
FROM e e1 JOIN e e2 ON e2.src = e1.dst
JOIN members mx ON mx.member_id = e1.src JOIN members my ON my.member_id = e1.dst
WHERE mx.age < my.age
GROUP BY 1, 2, 3
"""

MUTUAL_PAIRS_SQL = f"""
WITH e AS ({MEMBER_EDGES_SQL})
SELECT e1.src AS a, e1.dst AS b, count(*) AS matches
FROM e e1 JOIN e e2 ON e2.src = e1.dst AND e2.dst = e1.src
JOIN members mb ON mb.member_id = e1.dst
WHERE mb.age > 30
GROUP BY 1, 2
"""

SUBGRAPH_PATHS_SQL = """
WITH v AS (SELECT member_id FROM members WHERE age > 30),
     e AS (SELECT * FROM member_links WHERE relationship = 'friend'
           AND src IN (SELECT member_id FROM v) AND dst IN (SELECT member_id FROM v))
SELECT e1.src AS x, e1.dst AS y, e2.dst AS z, count(*) AS paths
FROM e e1 JOIN e e2 ON e2.src = e1.dst
GROUP BY 1, 2, 3
"""


def _pagerank_sql(rounds: int, reset: float) -> str:
    """Unrolled PageRank: one CTE per round over weighted member edges."""
    ctes = [
        f"e AS (SELECT src, dst, count(*) AS m FROM ({MEMBER_EDGES_SQL}) GROUP BY 1, 2)",
        "o AS (SELECT src, sum(m) AS out FROM e GROUP BY 1)",
        "w AS (SELECT e.src, e.dst, e.m / o.out AS w FROM e JOIN o USING (src))",
        "r0 AS (SELECT member_id AS id, 1.0::DOUBLE AS rank FROM members)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS (SELECT v.id, {reset} + {1 - reset} * coalesce(c.s, 0) AS rank FROM r{i - 1} v LEFT JOIN "
            f"(SELECT w.dst AS id, sum(r.rank * w.w) AS s FROM w JOIN r{i - 1} r ON r.id = w.src GROUP BY 1) c "
            f"USING (id))")
    return ("WITH " + ",\n".join(ctes)
            + f"\nSELECT id, rank * (SELECT count(*) FROM r{rounds}) / (SELECT sum(rank) FROM r{rounds}) AS rank "
            f"FROM r{rounds}")


PAGERANK_SQL = _pagerank_sql(ROUNDS, RESET)

PAGERANK_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p.rank DESC, p.id) AS INTEGER) AS pos, p.id, m.name, p.rank
FROM ({PAGERANK_SQL}) p JOIN members m ON m.member_id = p.id
QUALIFY pos <= 10
"""

MEMBER_NAMES_SQL = "SELECT member_id, name FROM members"


def parquet_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """member_id and name written as a Parquet folder (replaced on rerun) and read back."""
    out = out_dir or work_dir(spark, "members") + "/members"
    members = read_table(spark, data_dir, "members")
    return write_and_read_back(spark, members, out, ["member_id", "name"])


def social_graph_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the vertices as Parquet and report graph measures as (measure, value) rows."""
    base = out_dir or work_dir(spark, "social-graph")
    saved = write_and_read_back(spark, vertices(spark, data_dir), base + "/vertices", ["id", "name", "age"])
    e = edges(spark, data_dir)
    sub_v, sub_e = graph.subgraph(saved, e, F.col("age") > 30, F.col("relationship") == "friend")
    ranks = graph.pagerank(saved, e, RESET, ROUNDS)

    def one(name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(expr.cast("double").alias("value")).select(F.lit(name).alias("measure"), "value")

    parts = [
        one("vertices", saved, F.count(F.lit(1))),
        one("edges", e, F.count(F.lit(1))),
        one("follow_edges", e, F.count_if(F.col("relationship") == "follow")),
        one("min_age", saved, F.min("age")),
        one("max_in_degree", graph.in_degrees(e), F.max("in_degree")),
        one("max_out_degree", graph.out_degrees(e), F.max("out_degree")),
        one("max_pagerank", ranks, F.max("rank")),
        one("subgraph_vertices", sub_v, F.count(F.lit(1))),
        one("subgraph_edges", sub_e, F.count(F.lit(1))),
        one("two_hop_paths_younger_first", graph.two_hop_paths(saved, e, F.col("x_age") < F.col("y_age")),
            F.sum("paths")),
        one("mutual_pairs_over_30", graph.mutual_pairs(saved, e, F.col("b_age") > 30), F.sum("matches")),
        one("subgraph_two_hop_paths", graph.two_hop_paths(sub_v, sub_e), F.sum("paths")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM member_links
           WHERE relationship = 'follow' AND src <> dst
             AND src IN (SELECT member_id FROM members) AND dst IN (SELECT member_id FROM members)),
     c AS (SELECT a.src AS member_id, b.dst AS suggested_id, count(*) AS via
           FROM f a JOIN f b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2),
     o AS (SELECT c.* FROM c ANTI JOIN member_links l ON l.src = c.member_id AND l.dst = c.suggested_id)
SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY via DESC, suggested_id) AS INTEGER) AS rank,
       suggested_id, via
FROM o QUALIFY rank <= 5
"""

CLUSTERING_SQL = f"""
WITH n AS (SELECT DISTINCT src AS a, dst AS b FROM ({MEMBER_EDGES_SQL}) WHERE src <> dst
           UNION SELECT dst, src FROM ({MEMBER_EDGES_SQL}) WHERE src <> dst),
     d AS (SELECT a, count(*) AS neighbours FROM n GROUP BY 1),
     t AS (SELECT x.a, count(*) AS triangles FROM n x JOIN n y ON y.a = x.a AND x.b < y.b JOIN n z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT member_id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM (SELECT DISTINCT member_id FROM members) LEFT JOIN d ON d.a = member_id LEFT JOIN t ON t.a = member_id
"""
