"""Graph operators on two DataFrames: ``vertices(vertex_id, ...)`` and ``edges(src, dst, weight)``.

Iterative algorithms run a driver loop in which every round is a join and an aggregate over the
graph; each round's state is written to the shared checkpoint folder and read back (the plan and
its size estimates stay flat, and a lost executor recomputes one round at most). Only one row comes
back to the driver to decide whether to stop. All of them run until nothing changes.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import cut_lineage, written

COMPACT_EVERY = 8
STEPS_PER_ROUND = 10
#: Edges of one source whose neighbour lists are made in one place.
LIST_BLOCK_EDGES = 500
#: Edges of one source that the search for paths keeps in one place.
HUB_EDGES = 100_000
#: Rounds of the core numbers between two that let whole regions fall at once.
ROUNDS_PER_FALL = 6


def counted_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose two endpoints are both vertices (semi joins; every edge row kept)."""
    ids = vertices.select(F.col("vertex_id").alias("_tp_id")).distinct()
    e = edges.join(ids, edges["src"] == ids["_tp_id"], "left_semi")
    return e.join(ids, e["dst"] == ids["_tp_id"], "left_semi")


def vertices_from_edges(edges: DataFrame, init: float = 1.0) -> DataFrame:
    """Every id occurring as an endpoint, with value ``init`` and its degree.

    The degree counts edge rows touching the id (a self loop counts twice).
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex_id"))
    return (ends.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("degree"))
            .select("vertex_id", F.lit(float(init)).alias("value"), "degree"))


def undirected(edges: DataFrame) -> DataFrame:
    """Each edge row and its reverse, weights and repeats kept; one scan, no shuffle."""
    both = F.array(F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"),
                            F.col("weight").alias("weight")),
                   F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"),
                            F.col("weight").alias("weight")))
    return edges.select(F.inline(both))


def triplets(vertices: DataFrame, edges: DataFrame, how: str = "inner") -> DataFrame:
    """Edges with both endpoint names. ``inner`` drops edges with a missing endpoint."""
    v = vertices.select("vertex_id", "name")
    s = v.select(F.col("vertex_id").alias("_s"), F.col("name").alias("src_name"))
    d = v.select(F.col("vertex_id").alias("_d"), F.col("name").alias("dst_name"))
    j = edges.join(s, edges["src"] == s["_s"], how).join(d, F.col("dst") == d["_d"], how)
    return j.select("src", "dst", "weight", "src_name", "dst_name")


def dangling(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with an endpoint missing from ``vertices``, tagged and counted."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    ids = vertices.select("vertex_id").distinct()
    s = ids.select(F.col("vertex_id").alias("_s"), F.lit(True).alias("_s_ok"))
    d = ids.select(F.col("vertex_id").alias("_d"), F.lit(True).alias("_d_ok"))
    j = pairs.join(s, pairs["src"] == s["_s"], "left").join(d, F.col("dst") == d["_d"], "left")
    s_missing, d_missing = F.col("_s_ok").isNull(), F.col("_d_ok").isNull()
    missing = (F.when(s_missing & d_missing, "both").when(s_missing, "src")
               .when(d_missing, "dst"))
    return j.where(s_missing | d_missing).select("src", "dst", missing.alias("missing"), "rows")


def self_loops(edges: DataFrame) -> DataFrame:
    """Vertices with edges to themselves and the number of such edge rows."""
    return (edges.where(F.col("src") == F.col("dst"))
            .groupBy(F.col("src").alias("vertex_id")).agg(F.count(F.lit(1)).alias("rows")))


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Ordered pairs on two or more edge rows (weights ignored), with their row counts."""
    return (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def isolated(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that are no edge row's src or dst (dangling edges still count)."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("_id")).distinct()
    return vertices.join(ends, vertices["vertex_id"] == ends["_id"], "left_anti")


def lists_so_far(edges: DataFrame, block_edges: int = LIST_BLOCK_EDGES) -> DataFrame:
    """Each edge of ``edges(src, dst, seq)`` with its ``position`` and the ``neighbours`` of its source so far.

    ``neighbours`` holds the targets of the source's edges in the order of ``seq``, up to this edge. The lists of a hub
    are long and many, so its edges are dealt in blocks to many tasks, each with the part of the list that it needs.
    """
    lists = edges.groupBy("src").agg(F.array_sort(F.collect_list(F.struct("seq", "dst"))).alias("all"))
    first = F.explode(F.sequence(F.lit(1), F.size("all"), F.lit(block_edges))).alias("first")
    last = F.least(F.size("all"), F.col("first") + block_edges - 1)
    blocks = lists.select("src", "all", first).select(
        "src", "first", F.slice("all.dst", 1, last).alias("targets"), F.slice("all.seq", F.col("first"), last - F.col("first") + 1).alias("seqs"))
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = blocks.repartition(tasks, "src", "first").select("src", "first", "targets", F.posexplode("seqs").alias("i", "seq"))
    position = F.col("first") + F.col("i")
    return each.select("src", F.element_at("targets", position).alias("dst"), "seq", position.cast("long").alias("position"),
                       F.slice("targets", F.lit(1), position).alias("neighbours"))


def _neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Distinct undirected neighbour relation ``(u, v)``, both directions, no self loops."""
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    both = e.select(F.inline(F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v")),
                                     F.struct(F.col("dst").alias("u"), F.col("src").alias("v")))))
    return both.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component (direction ignored).

    ``edges`` should hold only edges between vertices (see :func:`counted_edges`); a vertex on no
    edge is its own component.
    """
    ids = vertices.select(F.col("vertex_id").alias("u")).distinct()
    stars = component_stars(edges.select("src", "dst"))
    return (ids.join(stars, "u", "left")
            .select(F.col("u").alias("vertex_id"), F.coalesce("root", "u").alias("component")))


def component_stars(edges: DataFrame) -> DataFrame:
    """``(u, root)`` for every endpoint that is not its component's smallest id.

    Alternating large-star and small-star rounds rewire the edges until each component is a star
    around its smallest id; the number of rounds grows with the logarithm of the component size,
    also for long chains. A round is two (partial aggregate, join) pairs, so a hub's edges are
    never gathered in one place. Ends when a round changes nothing.
    """
    src, dst = edges.columns[:2]
    links = written(edges.where(F.col(src) != F.col(dst))
                    .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("root"))
                    .distinct(), "stars")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "root"))).first()
        if state == before:
            return links
        before = state
        links = written(_small_star(_large_star(links)), "stars")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a vertex to the smallest id next to it (itself included)."""
    both = links.select(F.inline(F.array(
        F.struct(F.col("u").alias("a"), F.col("root").alias("b")),
        F.struct(F.col("root").alias("a"), F.col("u").alias("b")))))
    low = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(low.hint("merge"), "a")
            .select(F.col("b").alias("u"), F.least("a", "m").alias("root")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a vertex and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("root").alias("m"))
    moved = (links.join(low.hint("merge"), "u").where(F.col("root") != F.col("m"))
             .select(F.col("root").alias("u"), F.col("m").alias("root")))
    return low.select("u", F.col("m").alias("root")).unionByName(moved).distinct()


def _dealt(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` with all of a ``key`` in the same task, one task for each core."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *key)


def _kept(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` dealt by ``key`` and kept that way: a join with other dealt rows moves only those.

    A table written to files would be dealt anew in every join. What memory can't hold is kept on disk; the caller
    gives it free with ``unpersist``.
    """
    return _dealt(rows, *key).sortWithinPartitions(*key).persist()


def _least_cost(ids: DataFrame, edges: DataFrame, source: int, zero) -> DataFrame:
    """Least total ``weight`` of a path from ``source``, for every id that a path reaches.

    The edges are dealt by source once, those of a hub in several parts, and stay in place. Only vertices improved
    in the last round relax their out-edges, so a round moves these vertices, what they pass on and the costs known so
    far, never the edges. The costs are a written base table plus the written improvements of recent rounds; every
    ``COMPACT_EVERY`` rounds the improvements are folded into a new base. Ends when nothing improves, whatever the
    path length.
    """
    edges = written(edges.select("src", "dst", "weight"), "edges")
    # few rows: each stands for more than HUB_EDGES edges
    hubs = written(edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / HUB_EDGES).cast("int").alias("parts")).where("parts > 1"), "hubs")
    parts = F.coalesce("parts", F.lit(1))
    key = ["src"] if hubs.isEmpty() else ["src", "part"]  # joins by one column are faster
    out = _kept(edges.join(F.broadcast(hubs), "src", "left").select("src", F.pmod(F.hash("dst"), parts).alias("part"), "dst", "weight"), *key)
    out.count()  # a join deals them anew as long as they are not kept yet
    base = written(ids.where(F.col("vertex_id") == source)
                   .select("vertex_id", F.lit(zero).alias("cost")), "paths")
    known, rounds, improved = base, 0, base
    while not improved.isEmpty():
        front = improved.withColumnRenamed("vertex_id", "src").join(F.broadcast(hubs), "src", "left")
        front = _dealt(front.select("src", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "cost"), *key)
        passed = out.join(front.hint("merge"), key).select(F.col("dst").alias("vertex_id"), (F.col("cost") + F.col("weight")).alias("new"))
        # one grouping finds the best new cost of a vertex and compares it with the known one
        both = passed.unionByName(known, allowMissingColumns=True).groupBy("vertex_id").agg(F.min("new").alias("new"), F.min("cost").alias("cost"))
        better = both.where(F.col("new").isNotNull() & (F.col("cost").isNull() | (F.col("new") < F.col("cost"))))
        improved = written(better.select("vertex_id", F.col("new").alias("cost")), "paths")
        known, rounds = known.unionByName(improved), rounds + 1
        if rounds % COMPACT_EVERY == 0:
            known = written(_lowest(known), "paths")
    out.unpersist()
    return _lowest(known)


def _lowest(costs: DataFrame) -> DataFrame:
    """The least of the costs of each vertex."""
    return costs.groupBy("vertex_id").agg(F.min("cost").alias("cost"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """Least total weight of a directed path from ``source`` to every vertex.

    Weights must not be negative; edges with a null weight are ignored. Unreachable vertices get
    a null distance.
    """
    e = edges.where(F.col("weight").isNotNull()).select("src", "dst", "weight")
    if not e.where(F.col("weight") < 0).isEmpty():
        raise ValueError("negative edge weights are not supported")
    ids = vertices.select("vertex_id").distinct()
    cost = _least_cost(ids, e, source, 0.0)
    return (ids.join(cost, "vertex_id", "left")
            .select("vertex_id", F.col("cost").alias("distance")))


def bfs_levels(vertices: DataFrame, edges: DataFrame, start: int) -> DataFrame:
    """Hop distance from ``start`` over the undirected graph; unreachable vertices give no row."""
    pairs = _neighbour_pairs(edges).select(F.col("u").alias("src"), F.col("v").alias("dst"),
                                           F.lit(1).alias("weight"))
    ids = vertices.select("vertex_id").distinct()
    cost = _least_cost(ids, pairs, start, 0)
    return cost.select("vertex_id", F.col("cost").alias("depth"))


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle ``a < b < c`` of the undirected simple graph (loops and repeats ignored).

    Edges are oriented from the endpoint with the smaller (degree, id) to the larger, so every
    vertex has O(sqrt(m)) out-edges; triangles are 2-paths ``u -> v -> w`` closed by ``u -> w``.
    """
    und = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    und = cut_lineage(und)
    deg = (und.select(F.explode(F.array("a", "b")).alias("x"))
           .groupBy("x").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("x").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("x").alias("b"), F.col("d").alias("db"))
    j = und.join(da, "a").join(db, "b")
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = cut_lineage(j.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v")))
    e1 = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    e2 = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    paths = e1.join(e2, "y")
    close = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    tri = paths.join(close, ["x", "z"], "left_semi")
    s = F.sort_array(F.array("x", "y", "z"))
    return tri.select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, precision: float = 1e-3) -> DataFrame:
    """Importance of each vertex: it counts more if important vertices link to it. The ranks add up to 1.

    ``edges`` should hold only edges between vertices; repeated ones count each. What reaches a vertex that
    no edge leaves is shared out over all vertices. Each rank is within ``precision`` of the exact one.

    Every step gives each vertex one unit and what its neighbours passed on; the ranks are proportional to these
    amounts. All later steps together change an amount at most by its own size times the largest change of the
    last step, which tells when to stop.
    """
    one = vertices.select("vertex_id").distinct().select("vertex_id", F.lit(1.0).alias("amount"), F.lit(0.0).alias("before"))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("links"))
    shares = written(pairs.join(out, "src").select("src", "dst", (F.lit(damping) * F.col("n") / F.col("links")).alias("share")).repartition("src"), "shares")
    one = written(one, "amounts")
    rank = one
    while True:
        for _ in range(STEPS_PER_ROUND):
            passed = rank.join(shares, F.col("vertex_id") == F.col("src")).select(F.col("dst").alias("vertex_id"), (F.col("amount") * F.col("share")).alias("amount"), F.lit(0.0).alias("before"))
            last, rank = rank, one.unionByName(passed).groupBy("vertex_id").agg(F.sum("amount").alias("amount"), F.sum("before").alias("before"))
        # the last step also keeps the amounts before it
        known = one.unionByName(passed).unionByName(last.select("vertex_id", F.lit(0.0).alias("amount"), F.col("amount").alias("before")))
        rank = written(known.groupBy("vertex_id").agg(F.sum("amount").alias("amount"), F.sum("before").alias("before")), "amounts")
        change, whole = rank.agg(F.max(F.col("amount") - F.col("before")), F.sum("amount")).first()
        if (change or 0.0) <= precision / 3:
            return rank.select("vertex_id", (F.col("amount") / F.lit(whole)).alias("rank"))


def member_profiles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: followers, neighbours, triangles, clustering and component with its size.

    ``edges`` should hold only edges between vertices; self loops, weights and repeats don't count.
    ``clustering`` is the share of pairs of neighbours that are neighbours of each other, null with fewer than two.
    """
    links = written(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "links")
    count = F.count(F.lit(1))
    followers = links.groupBy(F.col("dst").alias("vertex_id")).agg(count.alias("followers"))
    following = links.groupBy(F.col("src").alias("vertex_id")).agg(count.alias("following"))
    neighbours = _neighbour_pairs(links).groupBy(F.col("u").alias("vertex_id")).agg(count.alias("neighbours"))
    corners = triangles(links).select(F.explode(F.array("a", "b", "c")).alias("vertex_id")).groupBy("vertex_id").agg(count.alias("triangles"))
    component = written(connected_components(vertices, links), "components")
    sizes = component.groupBy("component").agg(count.alias("component_size"))
    out = vertices.select("vertex_id", "name").join(component, "vertex_id").join(sizes, "component")
    for part in (followers, following, neighbours, corners):
        out = out.join(part, "vertex_id", "left")
    n = F.col("neighbours")
    return (out.fillna(0, ["followers", "following", "neighbours", "triangles"])
            .withColumn("clustering", F.when(n > 1, 2 * F.col("triangles") / (n * (n - 1))))
            .select("vertex_id", "name", "followers", "following", "neighbours", "triangles", "clustering", "component", "component_size"))


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Core number of each vertex: the largest k of a group with it in which all have k neighbours or more.

    ``edges`` should hold only edges between vertices; direction, self loops and repeats don't count.

    Each vertex starts with its number of neighbours as an upper bound. A bound of k needs k neighbours with
    bounds of k or more, else it falls; the bounds are exact once none falls. Neighbours are counted by bound, so a
    hub's are never collected in a row. The joins are merge joins: a broadcast sends its table through the driver, in
    every round anew. Long chains would fall link by link: see :func:`_fall_together`.
    """
    pairs = _kept(_neighbour_pairs(edges), "v")
    bounds = written(pairs.groupBy("u").agg(F.count(F.lit(1)).alias("core")), "cores")
    downwards = Window.partitionBy("u").orderBy(F.col("bound").desc())
    for step in itertools.count(1):
        other = _dealt(bounds.select(F.col("u").alias("v"), F.col("core").alias("bound")), "v")
        near = pairs.join(other.hint("merge"), "v").groupBy("u", "bound").agg(F.count(F.lit(1)).alias("n"))
        near = near.join(bounds.hint("merge"), "u").withColumn("holding", F.sum("n").over(downwards))
        # support: neighbours whose bounds are as high as the vertex's own
        support = F.coalesce(F.max(F.when(F.col("bound") >= F.col("core"), F.col("holding"))), F.lit(0))
        state = near.groupBy("u", "core").agg(F.max(F.least("bound", "core", "holding")).alias("next"), support.alias("support"))
        state = written(state, "cores")
        if state.where("next < core").isEmpty():
            pairs.unpersist()
            ids = vertices.select(F.col("vertex_id").alias("u")).distinct()
            return ids.join(bounds.hint("merge"), "u", "left").select(F.col("u").alias("vertex_id"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))
        bounds = (state if step % ROUNDS_PER_FALL else _fall_together(pairs, state)).select("u", F.col("next").alias("core"))


def _fall_together(pairs: DataFrame, state: DataFrame) -> DataFrame:
    """Lower the bounds of whole regions that can't stand.

    A vertex that has just enough support loses its bound with any neighbour of the same bound. So once one vertex
    of a region of such neighbours falls, all of it does.
    """
    tight = state.where("support <= core").select("u", "core")
    other = _dealt(tight.withColumnsRenamed({"u": "v"}), "v")
    links = pairs.join(other.hint("merge"), "v").join(tight.hint("merge"), ["u", "core"]).select("u", "v")
    region = tight.join(component_stars(links).hint("merge"), "u", "left").select("u", F.coalesce("root", "u").alias("region"))
    falling = region.join(state.where("next < core").hint("merge"), "u", "left_semi").select("region").distinct()
    fallen = region.join(falling.hint("merge"), "region", "left_semi").select("u", F.lit(1).alias("fallen"))
    lower = F.least("next", F.col("core") - F.coalesce("fallen", F.lit(0)))
    return written(state.join(fallen.hint("merge"), "u", "left").withColumn("next", lower), "cores")


def read_graph_csv(spark, vertices_path: str, edges_path: str, vertices_header: bool = True,
                   edges_header: bool = False, sep: str = ","):
    """A graph from delimited files: ``vertex_id,name`` and ``src,dst,weight``.

    The header flag is set per file, so a headerless edge file keeps its first edge.
    """
    from tidepool.sources.files import read_delimited
    v = read_delimited(spark, vertices_path, "vertex_id bigint, name string", sep, vertices_header)
    e = read_delimited(spark, edges_path, "src bigint, dst bigint, weight double", sep, edges_header)
    return v, e
