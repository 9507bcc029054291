"""Graph measures on small made-up graphs, held against a linear solver and plain counting."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators import graph


@pytest.mark.parametrize("damping", [0.5, 0.85])
def test_page_rank_equals_a_linear_solver(spark, damping):
    # self loop, repeated edge, dead end (6), isolated vertex (7) and a hub (1)
    links = [(1, 1), (1, 2), (2, 3), (2, 3), (2, 1), (3, 1), (4, 1), (5, 1), (5, 6), (3, 6)]
    n = 7
    step = np.zeros((n, n))
    for a, b in links:
        step[b - 1, a - 1] += 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))
    vertices = spark.createDataFrame([(i + 1,) for i in range(n)], "vertex_id long")
    got = {r.vertex_id: r.rank for r in graph.page_rank(vertices, spark.createDataFrame(links, "src long, dst long"), damping).collect()}
    assert all(abs(got[i + 1] / exact[i] - 1) < 1e-3 for i in range(n)) and abs(sum(got.values()) - 1) < 1e-3


def test_page_rank_without_edges_or_vertices(spark):
    vertices, none = spark.createDataFrame([(1,), (2,)], "vertex_id long"), spark.createDataFrame([], "src long, dst long")
    assert [r["rank"] for r in graph.page_rank(vertices, none).collect()] == [0.5, 0.5]
    assert graph.page_rank(vertices.limit(0), none).count() == 0


def _cores_by_peeling(n, links):
    near = {v: set() for v in range(n)}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for other in near.pop(v):
            near[other].discard(v)
    return core


def test_core_numbers_equal_peeling(spark):
    rng = random.Random(5)
    # a dense group, a sparse one, a ring with a chain on it, a long chain in mixed order, loops, repeats and isolated vertices
    links = [(a, b) for a in range(12) for b in range(12) if rng.random() < 0.5]
    links += [(rng.randrange(60), rng.randrange(60)) for _ in range(110)]
    links += [(60 + i, 60 + (i + 1) % 9) for i in range(9)] + [(65, 70), (70, 71), (71, 72), (72, 72)]
    chain = rng.sample(range(80, 480), 400)
    links += list(zip(chain, chain[1:]))
    vertices = spark.createDataFrame([(i,) for i in range(490)], "vertex_id long")
    got = {r.vertex_id: r.core for r in graph.core_numbers(vertices, spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == _cores_by_peeling(490, links)


def test_core_numbers_without_edges(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert [r.core for r in graph.core_numbers(spark.createDataFrame([(1,)], "vertex_id long"), none).collect()] == [0]


def test_core_numbers_send_no_table_through_the_driver(spark, monkeypatch):
    plans, written = [], graph.written
    monkeypatch.setattr(graph, "written", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df, name))
    links = spark.range(12).select("id", (F.col("id") + 1).alias("dst")).toDF("src", "dst")
    got = graph.core_numbers(spark.range(13).toDF("vertex_id"), links).collect()
    assert len(got) == 13 and {r.core for r in got} == {1}
    assert any("SortMergeJoin" in p for p in plans) and not [p for p in plans if "Broadcast" in p]


def test_rounds_of_shortest_paths_leave_the_edges_in_place(spark, monkeypatch):
    plans, written = [], graph.written
    monkeypatch.setattr(graph, "written", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df, name))
    links = spark.range(6).select("id", (F.col("id") + 1).alias("dst"), F.lit(0.5).alias("weight")).toDF("src", "dst", "weight")
    got = graph.shortest_paths(spark.range(8).toDF("vertex_id"), links, 0).collect()
    assert {r.vertex_id: r.distance for r in got} == {i: i / 2 for i in range(7)} | {7: None}
    # between the join of a round and the kept edges nothing is dealt anew
    to_edges = [p.split("SortMergeJoin")[1].split("InMemoryTableScan")[0] for p in plans if "SortMergeJoin" in p]
    assert len(to_edges) == 7 and not [p for p in to_edges if "Exchange" in p]


def test_edges_of_a_hub_are_followed_by_many_tasks(spark, monkeypatch):
    kept, keep = [], graph._kept
    monkeypatch.setattr(graph, "HUB_EDGES", 5)
    monkeypatch.setattr(graph, "_kept", lambda rows, *key: kept.append(keep(rows, *key).select("src", F.spark_partition_id().alias("task")).distinct().collect()) or keep(rows, *key))
    # a hub with 40 edges, each to a vertex with one edge onwards
    links = [(0, i, float(i)) for i in range(1, 41)] + [(i, i + 40, 1.0) for i in range(1, 41)]
    got = graph.shortest_paths(spark.range(81).toDF("vertex_id"), spark.createDataFrame(links, "src long, dst long, weight double"), 0).collect()
    assert {r.vertex_id: r.distance for r in got} == {0: 0.0} | {i: float(i) for i in range(1, 41)} | {i + 40: i + 1.0 for i in range(1, 41)}
    assert len([r for r in kept[0] if r.src == 0]) > 1 and len([r for r in kept[0] if r.src == 1]) == 1
