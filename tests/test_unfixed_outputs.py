"""Jobs whose output has no result SQL, checked against brute force on small made-up rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions.timefns import time_bucket
from tidepool.operators.ordered import following
from tidepool.operators.rows import index_within_partition
from tidepool.plans import graphs


def test_index_rows_restart_per_partition(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id"))
    got = index_within_partition(df).collect()
    by_part = {}
    for r in got:
        by_part.setdefault(r["partition"], []).append((r["id"], r["index"]))
    assert len(by_part) == 7
    for rows in by_part.values():
        rows.sort()
        assert [i for _, i in rows] == list(range(len(rows)))


def test_running_adjacency_matches_brute_force(spark, sf_small):
    got = graphs.running_adjacency(spark, sf_small).collect()
    by_src = {}
    for r in sorted(got, key=lambda r: r.seq):
        by_src.setdefault(r.src, []).append(r)
    for rows in by_src.values():
        seen = []
        for r in rows:
            seen.append(r.dst)
            assert r.neighbours == seen and r.position == len(seen)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 40)), min_size=1, max_size=60),
       st.integers(1, 3), st.integers(2, 9))
def test_following_matches_brute_force(spark, events, k, width):
    # made-up events with many ties and empty buckets
    rows = [(i, key, sec) for i, (key, sec) in enumerate(events)]
    df = (spark.createDataFrame(rows, "id long, k string, sec long")
          .withColumn("ts", F.timestamp_add("SECOND", "sec", F.lit("1970-01-01").cast("timestamp_ntz"))))
    got = following(df, ["k"], ["ts", "id"], time_bucket("ts", width), F.struct("id"), k=k)
    got = {r.id: [None if r[f"next{j}"] is None else r[f"next{j}"].id for j in range(1, k + 1)]
           for r in got.collect()}
    for key in "abc":
        seq = sorted((sec, i) for i, kk, sec in rows if kk == key)
        for pos, (_, i) in enumerate(seq):
            exp = [seq[pos + j][1] if pos + j < len(seq) else None for j in range(1, k + 1)]
            assert got[i] == exp


def test_graph_components_match_union_find(spark):
    rnd = random.Random(5)
    # made-up graph: a long chain plus random small pieces and isolated vertices
    edges = [(i, i + 1) for i in range(1, 30)] + [(rnd.randint(40, 80), rnd.randint(40, 80)) for _ in range(30)]
    vertices = list(range(1, 90))
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    exp = {v: min(ms) for ms in members.values() for v in ms}
    from tidepool.operators import graph as g
    v = spark.createDataFrame([(x,) for x in vertices], "vertex_id long")
    e = spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src long, dst long, weight double")
    got = {r.vertex_id: r.component for r in g.connected_components(v, e).collect()}
    assert got == exp


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("uv"), st.integers(0, 30), st.sampled_from("fsx")),
                min_size=1, max_size=50))
def test_patterns_match_brute_force(spark, events):
    from tidepool.operators.patterns import first_later, strict_sequence
    # made-up login attempts: f = failure, s = success, x = anything else; many equal times
    rows = [(i, u, sec, kind) for i, (u, sec, kind) in enumerate(events)]
    df = (spark.createDataFrame(rows, "id long, u string, sec long, kind string")
          .withColumn("ts", F.timestamp_add("SECOND", "sec", F.lit("1970-01-01").cast("timestamp_ntz"))))
    is_f, is_s = F.col("kind") == "f", F.col("kind") == "s"
    pairs = strict_sequence(df, ["u"], "ts", ["id"], [is_f, is_f], carry=["id"], within_seconds=5,
                            bucket_seconds=4)
    got_pairs = sorted((r.id, r.step2.id) for r in pairs.collect())
    nxt = first_later(df, ["u"], "ts", ["id"], is_s, F.struct(F.col("id").alias("id")), "ok",
                      bucket_seconds=4)
    got_ok = {r.id: (r.ok.id if r.ok else None) for r in nxt.collect()}
    exp_pairs, exp_ok = [], {}
    for user in "uv":
        seq = sorted((sec, i, kind) for i, uu, sec, kind in rows if uu == user)
        for p, (sec, i, kind) in enumerate(seq):
            if p + 1 < len(seq):
                sec2, j, kind2 = seq[p + 1]
                if kind == kind2 == "f" and sec2 - sec <= 5:
                    exp_pairs.append((i, j))
            later = [j for _, j, k in seq[p + 1:] if k == "s"]
            exp_ok[i] = later[0] if later else None
    assert got_pairs == sorted(exp_pairs)
    assert got_ok == exp_ok
