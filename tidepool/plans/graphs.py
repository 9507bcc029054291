"""Graph jobs over ``graph_vertices(vertex_id, name)`` and ``graph_edges(src, dst, weight)``.

Where a job says an edge counts only between known vertices, dangling edges are removed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import graph as g
from tidepool.sources.tables import read_table


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "graph_vertices")


def edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "graph_edges")


def graph_from_edges(spark: SparkSession, folder: str, init: float = 1.0) -> DataFrame:
    """The vertex set implied by the edges, each with an initial value and its degree."""
    return g.vertices_from_edges(edges(spark, folder), init)


def graph_undirected(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge and its reverse, weights and repeats kept."""
    return g.undirected(edges(spark, folder))


def graph_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Edges between known vertices with both endpoint names."""
    return g.triplets(vertices(spark, folder), edges(spark, folder), "inner")


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edge pairs whose source, target or both are not known vertices."""
    return g.dangling(vertices(spark, folder), edges(spark, folder))


def self_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices with edges to themselves, with the number of such rows."""
    return g.self_loops(edges(spark, folder))


def duplicate_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs occurring on more than one edge row."""
    return g.duplicate_edges(edges(spark, folder))


def isolated_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices on no edge row."""
    return g.isolated(vertices(spark, folder), edges(spark, folder)).select("vertex_id", "name")


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex labelled with the smallest id of its (undirected) component."""
    v = vertices(spark, folder)
    return g.connected_components(v, g.counted_edges(v, edges(spark, folder)))


def shortest_paths(spark: SparkSession, folder: str, source: int = 1) -> DataFrame:
    """Weighted directed distance from ``source`` to every vertex (null when unreachable)."""
    v = vertices(spark, folder)
    return g.shortest_paths(v, g.counted_edges(v, edges(spark, folder)), source)


def bfs_levels(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Hop distance from ``start`` over the undirected graph, reachable vertices only."""
    v = vertices(spark, folder)
    return g.bfs_levels(v, g.counted_edges(v, edges(spark, folder)), start)


def triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Every triangle a < b < c of the undirected graph between known vertices."""
    v = vertices(spark, folder)
    return g.triangles(g.counted_edges(v, edges(spark, folder)))


def page_rank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """Every vertex with its rank in the directed graph; a vertex counts more if important ones link to it."""
    v = vertices(spark, folder)
    return g.page_rank(v, g.counted_edges(v, edges(spark, folder)), damping)


def network_member_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its followers, neighbours, triangles, clustering and component."""
    v = vertices(spark, folder)
    return g.member_profiles(v, g.counted_edges(v, edges(spark, folder)))


def network_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its core number: how deep inside densely linked groups it sits."""
    v = vertices(spark, folder)
    return g.core_numbers(v, g.counted_edges(v, edges(spark, folder)))


def graph_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row of graph quality counts, including the number of connected components."""
    v, e = vertices(spark, folder), edges(spark, folder)
    ids = v.select("vertex_id").distinct()
    s_ok = ids.select(F.col("vertex_id").alias("_s"))
    d_ok = ids.select(F.col("vertex_id").alias("_d"))
    flagged = (e.join(s_ok.withColumn("_sv", F.lit(1)), e["src"] == s_ok["_s"], "left")
               .join(d_ok.withColumn("_dv", F.lit(1)), F.col("dst") == d_ok["_d"], "left"))
    edge_stats = flagged.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("_sv").isNull() | F.col("_dv").isNull(), 1)).alias("dangling_edges"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"))
    dup = g.duplicate_edges(e).agg(F.count(F.lit(1)).alias("duplicate_pairs"))
    iso = g.isolated(v, e).agg(F.count(F.lit(1)).alias("isolated"))
    comps = (g.connected_components(v, g.counted_edges(v, e))
             .agg(F.countDistinct("component").alias("components")))
    nv = v.agg(F.count(F.lit(1)).alias("vertices"))
    # every input here is a single aggregated row
    row = nv.crossJoin(edge_stats).crossJoin(dup).crossJoin(iso).crossJoin(comps)
    return row.select("vertices", "edges", "dangling_edges", "self_loops", "duplicate_pairs",
                      "isolated", "components")


def running_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """For each edge in arrival (file) order, its source's neighbour list so far, repeats kept.

    The list at an edge holds the destinations of all earlier edges of the same source and its
    own; its length equals ``position``. Output grows with the square of a vertex's out-degree.
    """
    return g.lists_so_far(edges(spark, folder).select("src", "dst", F.monotonically_increasing_id().alias("seq")))


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

_COUNTED = """ce AS (
  SELECT * FROM graph_edges
  WHERE src IN (SELECT vertex_id FROM graph_vertices) AND dst IN (SELECT vertex_id FROM graph_vertices)
)"""

GRAPH_FROM_EDGES_SQL = """
SELECT vertex_id, 1.0 AS value, count(*) AS degree
FROM (SELECT src AS vertex_id FROM graph_edges UNION ALL SELECT dst FROM graph_edges) GROUP BY 1"""

GRAPH_UNDIRECTED_SQL = """
SELECT src, dst, weight FROM graph_edges UNION ALL SELECT dst, src, weight FROM graph_edges"""

GRAPH_TRIPLETS_SQL = """
SELECT e.src, e.dst, e.weight, s.name AS src_name, d.name AS dst_name
FROM graph_edges e JOIN graph_vertices s ON s.vertex_id = e.src JOIN graph_vertices d ON d.vertex_id = e.dst"""

DANGLING_EDGES_SQL = """
SELECT src, dst,
       CASE WHEN s.vertex_id IS NULL AND d.vertex_id IS NULL THEN 'both'
            WHEN s.vertex_id IS NULL THEN 'src' ELSE 'dst' END AS missing, count(*) AS rows
FROM graph_edges e LEFT JOIN graph_vertices s ON s.vertex_id = e.src
     LEFT JOIN graph_vertices d ON d.vertex_id = e.dst
WHERE s.vertex_id IS NULL OR d.vertex_id IS NULL GROUP BY ALL"""

SELF_LOOPS_SQL = "SELECT src AS vertex_id, count(*) AS rows FROM graph_edges WHERE src = dst GROUP BY 1"

DUPLICATE_EDGES_SQL = "SELECT src, dst, count(*) AS rows FROM graph_edges GROUP BY ALL HAVING count(*) > 1"

ISOLATED_VERTICES_SQL = """
SELECT vertex_id, name FROM graph_vertices
WHERE vertex_id NOT IN (SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges)"""

CONNECTED_COMPONENTS_SQL = f"""WITH RECURSIVE {_COUNTED},
nb AS (SELECT src AS u, dst AS v FROM ce UNION SELECT dst, src FROM ce),
reach(root, v) AS (
  SELECT vertex_id, vertex_id FROM graph_vertices
  UNION
  SELECT reach.root, nb.v FROM reach JOIN nb ON nb.u = reach.v
)
SELECT v AS vertex_id, min(root) AS component FROM reach GROUP BY v"""

BFS_LEVELS_SQL = f"""WITH RECURSIVE {_COUNTED},
nb AS (SELECT src AS u, dst AS v FROM ce UNION SELECT dst, src FROM ce),
walk(v, depth) AS (
  SELECT 1::BIGINT, 0 UNION
  SELECT nb.v, walk.depth + 1 FROM walk JOIN nb ON nb.u = walk.v WHERE walk.depth < 200
)
SELECT v AS vertex_id, CAST(min(depth) AS INTEGER) AS depth FROM walk
WHERE v IN (SELECT vertex_id FROM graph_vertices) GROUP BY v"""

TRIANGLES_SQL = f"""WITH {_COUNTED},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ce WHERE src <> dst)
SELECT x.a, x.b, y.b AS c FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = x.a AND z.b = y.b"""

GRAPH_VALIDATION_REPORT_SQL = f"""WITH RECURSIVE {_COUNTED},
nb AS (SELECT src AS u, dst AS v FROM ce UNION SELECT dst, src FROM ce),
reach(root, v) AS (
  SELECT vertex_id, vertex_id FROM graph_vertices
  UNION
  SELECT reach.root, nb.v FROM reach JOIN nb ON nb.u = reach.v
),
comp AS (SELECT v, min(root) AS c FROM reach GROUP BY v)
SELECT (SELECT count(*) FROM graph_vertices) AS vertices,
       (SELECT count(*) FROM graph_edges) AS edges,
       (SELECT count(*) FROM graph_edges WHERE src NOT IN (SELECT vertex_id FROM graph_vertices)
           OR dst NOT IN (SELECT vertex_id FROM graph_vertices)) AS dangling_edges,
       (SELECT count(*) FROM graph_edges WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM (SELECT src, dst FROM graph_edges GROUP BY ALL HAVING count(*) > 1)) AS duplicate_pairs,
       (SELECT count(*) FROM graph_vertices WHERE vertex_id NOT IN
           (SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges)) AS isolated,
       (SELECT count(DISTINCT c) FROM comp) AS components"""

SHORTEST_PATHS_SQL = """WITH RECURSIVE ce AS (
  SELECT * FROM graph_edges
  WHERE weight IS NOT NULL AND src IN (SELECT vertex_id FROM graph_vertices)
    AND dst IN (SELECT vertex_id FROM graph_vertices)
), sp(v, d) USING KEY (v) AS (
  SELECT 1::BIGINT, 0.0::DOUBLE
  UNION
  SELECT ce.dst, min(sp.d + ce.weight) FROM sp JOIN ce ON ce.src = sp.v
  LEFT JOIN recurring.sp AS cur ON cur.v = ce.dst
  GROUP BY ce.dst HAVING min(sp.d + ce.weight) < coalesce(min(cur.d), 'infinity'::DOUBLE)
)
SELECT g.vertex_id, sp.d AS distance FROM graph_vertices g LEFT JOIN sp ON sp.v = g.vertex_id"""


NETWORK_MEMBER_REPORT_SQL = f"""
WITH tri AS ({TRIANGLES_SQL}), comp AS ({CONNECTED_COMPONENTS_SQL}),
e AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst AND src IN (SELECT vertex_id FROM graph_vertices) AND dst IN (SELECT vertex_id FROM graph_vertices)),
n AS (SELECT src AS v, count(*) AS k FROM (SELECT src, dst FROM e UNION SELECT dst, src FROM e) GROUP BY 1),
t AS (SELECT v, count(*) AS t FROM (SELECT unnest([a, b, c]) AS v FROM tri) GROUP BY 1)
SELECT vertex_id, g.name, coalesce(i.c, 0) AS followers, coalesce(o.c, 0) AS following, coalesce(k, 0) AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN k > 1 THEN 2.0 * coalesce(t, 0) / (k * (k - 1)) END AS clustering, component, count(*) OVER (PARTITION BY component) AS component_size
FROM graph_vertices g JOIN comp USING (vertex_id) LEFT JOIN n ON n.v = vertex_id LEFT JOIN t ON t.v = vertex_id
LEFT JOIN (SELECT dst, count(*) AS c FROM e GROUP BY 1) i ON i.dst = vertex_id LEFT JOIN (SELECT src, count(*) AS c FROM e GROUP BY 1) o ON o.src = vertex_id"""
