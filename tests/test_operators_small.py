"""Hand-checked small cases for the generic operators. All inputs are made up for the tests."""

from pyspark.sql import functions as F

from tidepool.functions.timefns import seconds_to_ntz, time_bucket
from tidepool.operators import graph as g
from tidepool.operators.ordered import Running, running
from tidepool.operators.patterns import first_later, not_followed_within, strict_sequence
from tidepool.operators.windows import count_trigger, gap_sessions, top_n
from tidepool.plans.payments import high_value_pair_matches
from tidepool.plans.sensors import on_time_window_counts, top_vc


def _timed(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("ts", seconds_to_ntz("sec"))


def test_top_values_per_sliding_window(spark):
    rows = [(i, s, vc) for i, (s, vc) in enumerate([(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (11, 2)])]
    df = (spark.createDataFrame(rows, "line_no long, sec long, vc int")
          .withColumn("event_ts", seconds_to_ntz("sec")).withColumn("ingest_ts", F.col("event_ts")))
    got = top_vc(on_time_window_counts(df)).select(
        F.second("window_end").alias("end"), "rank", "vc", "cnt").collect()
    assert sorted(tuple(r) for r in got) == [
        (5, 1, 1, 2), (5, 2, 2, 1), (10, 1, 3, 3), (10, 2, 1, 2),
        (15, 1, 3, 3), (15, 2, 2, 1), (20, 1, 2, 1)]


def test_late_reading_is_dropped_from_closed_windows(spark):
    # the reading at 2 s arrives after one at 20 s: windows ending at or before 17 s are closed
    rows = [(1, 20, 7, 1), (2, 2, 7, 2)]
    df = (spark.createDataFrame(rows, "line_no long, sec long, vc int, arr long")
          .withColumn("event_ts", seconds_to_ntz("sec")).withColumn("ingest_ts", seconds_to_ntz("arr")))
    ends = {r[0].second for r in on_time_window_counts(df).select("window_end").collect()}
    assert ends == {25, 30}


def test_sessions_split_at_exact_gap(spark):
    df = _timed(spark, [(1, "k", 0, 1), (2, "k", 3, 1), (3, "k", 7, 1), (4, "j", 1, 5)],
                "id long, k string, sec long, v int")
    got = gap_sessions(df, ["k"], "ts", ["id"], 3, [F.count(F.lit(1)).alias("n")])
    out = sorted((r.k, r.session_start.second, r.session_end.second, r.n) for r in got.collect())
    assert out == [("j", 1, 4, 1), ("k", 0, 3, 1), ("k", 3, 6, 1), ("k", 7, 10, 1)]


def test_count_trigger_fires_on_complete_tens_only(spark):
    df = _timed(spark, [(i, "k", i, 1) for i in range(25)], "id long, k string, sec long, v int")
    got = count_trigger(df, ["k"], ["ts", "id"], time_bucket("ts", 7), 10, F.col("v").cast("long"))
    assert sorted((r.n, r.total) for r in got.collect()) == [(10, 10), (20, 20)]


def test_running_min_keeps_first_of_ties(spark):
    rows = [(1, "AI", 1, 1000.0), (2, "AI", 2, 1500.0), (3, "AI", 3, 900.0), (4, "Cloud", 4, 2000.0),
            (5, "Cloud", 5, 1800.0), (6, "Cloud", 6, 1800.0)]
    df = _timed(spark, rows, "id long, k string, sec long, cost double")
    got = running(df, ["k"], ["ts", "id"], time_bucket("ts", 2),
                  [Running("m", "min", F.struct("cost", "ts", "id"))])
    assert sorted((r.id, r.m.cost, r.m.id) for r in got.collect()) == [
        (1, 1000.0, 1), (2, 1000.0, 1), (3, 900.0, 3), (4, 2000.0, 4), (5, 1800.0, 5), (6, 1800.0, 5)]


def test_strict_and_relaxed_sequences(spark):
    kinds = ["start", "other", "middle", "end", "start", "middle", "end"]
    df = _timed(spark, [(i + 1, "u", i + 1, t) for i, t in enumerate(kinds)],
                "id long, k string, sec long, t string")
    is_ = lambda t: F.col("t") == t
    strict = strict_sequence(df, ["k"], "ts", ["id"], [is_("start"), is_("middle"), is_("end")],
                             carry=["id"])
    assert [(r.id, r.step2.id, r.step3.id) for r in strict.collect()] == [(5, 6, 7)]
    rec = F.struct(F.col("id").alias("id"))
    x = first_later(df, ["k"], "ts", ["id"], is_("end"), rec, "_end")
    x = first_later(x, ["k"], "ts", ["id"], is_("middle"),
                    F.struct(F.col("id").alias("id"), F.col("_end").alias("end")), "_mid")
    rel = x.where(is_("start") & F.col("_mid.end").isNotNull())
    assert sorted((r.id, r._mid.id, r._mid.end.id) for r in rel.collect()) == [(1, 3, 4), (5, 6, 7)]


def test_high_value_pairs_keyed(spark):
    rows = [(1, "u1", 1, 10.0), (2, "u2", 2, 6000.0), (3, "u2", 6, 6000.0), (4, "u3", 8, 10.0),
            (5, "u2", 12, 6000.0), (6, "u1", 15, 6000.0), (7, "u1", 18, 6000.0)]
    df = (spark.createDataFrame(rows, "payment_id long, account_id string, sec long, amount double")
          .withColumn("event_ts", seconds_to_ntz("sec")))
    got = high_value_pair_matches(df)
    assert sorted((r.first_id, r.second_id) for r in got.collect()) == [(2, 3), (3, 5), (6, 7)]


def test_first_success_within_limit(spark):
    rows = [(1, "u", 0, "fail"), (2, "u", 60, "fail"), (3, "u", 120, "success"),
            (4, "u", 360, "fail"), (5, "u", 420, "success"), (6, "v", 0, "fail"), (7, "v", 301, "success")]
    df = _timed(spark, rows, "id long, k string, sec long, s string")
    rec = F.struct(F.col("id").alias("id"), F.col("ts").alias("ts"))
    x = first_later(df, ["k"], "ts", ["id"], F.col("s") == "success", rec, "ok")
    m = x.where((F.col("s") == "fail") & (F.col("ok.ts") <= F.timestamp_add("SECOND", F.lit(300), "ts")))
    assert sorted((r.id, r.ok.id) for r in m.collect()) == [(1, 3), (2, 3), (4, 5)]


def test_inactivity_timeout_needs_the_horizon(spark):
    rows = [(1, "a", 1000), (2, "a", 4000), (3, "a", 7000), (4, "a", 9000), (5, "b", 1500), (6, "b", 3500)]
    df = (spark.createDataFrame(rows, "id long, k string, ms long")
          .withColumn("ts", F.timestamp_add("MILLISECOND", "ms", F.lit("1970-01-01").cast("timestamp_ntz"))))
    far = F.lit("2000-01-01").cast("timestamp_ntz")
    got = not_followed_within(df, ["k"], "ts", ["id"], F.lit(True), 5, far)
    assert sorted(r.id for r in got.collect()) == [4, 6]
    near = F.lit("1970-01-01 00:00:10").cast("timestamp_ntz")
    assert sorted(r.id for r in not_followed_within(df, ["k"], "ts", ["id"], F.lit(True), 5, near).collect()) == [6]


def test_top_n_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("w", 3, "b"), ("w", 3, "a"), ("w", 1, "c")], "g string, n int, v string")
    got = top_n(df, ["g"], [F.desc("n"), F.asc("v")], 2)
    assert [(r.rank, r.v) for r in got.orderBy("rank").collect()] == [(1, "a"), (2, "b")]


def _graph(spark, edges, vertices=None):
    e = spark.createDataFrame([(s, d, w) for s, d, w in edges], "src long, dst long, weight double")
    ids = vertices if vertices is not None else sorted({x for s, d, _ in edges for x in (s, d)})
    v = spark.createDataFrame([(i, f"v{i}") for i in ids], "vertex_id long, name string")
    return v, e


def test_components_run_to_convergence_on_long_chains(spark):
    chain = [(i, i + 1, 1.0) for i in range(100, 140)]
    v, e = _graph(spark, [(1, 2, 1.0), (2, 3, 1.0), (4, 5, 1.0), (6, 7, 1.0), (7, 8, 1.0)] + chain,
                  vertices=list(range(1, 10)) + list(range(100, 141)))
    got = {r.vertex_id: r.component for r in g.connected_components(v, e).collect()}
    assert [got[i] for i in range(1, 10)] == [1, 1, 1, 4, 4, 6, 6, 6, 9]
    assert {got[i] for i in range(100, 141)} == {100}


def test_shortest_paths_and_bfs(spark):
    v, e = _graph(spark, [(1, 2, 1.0), (2, 3, 1.0), (1, 3, 4.0), (3, 4, 2.0)], vertices=[1, 2, 3, 4, 5])
    got = {r.vertex_id: r.distance for r in g.shortest_paths(v, e, 1).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 2.0, 4: 4.0, 5: None}
    v, e = _graph(spark, [(0, 1, 1.0), (0, 2, 1.0), (1, 3, 1.0), (2, 4, 1.0), (3, 4, 1.0), (4, 5, 1.0)],
                  vertices=[0, 1, 2, 3, 4, 5, 6])
    depths = {r.vertex_id: r.depth for r in g.bfs_levels(v, e, 0).collect()}
    assert depths == {0: 0, 1: 1, 2: 1, 3: 2, 4: 2, 5: 3}


def test_triangles_ignore_repeats_and_direction(spark):
    _, e = _graph(spark, [(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 4, 1.0), (4, 5, 1.0), (1, 3, 1.0),
                          (2, 4, 1.0), (5, 5, 1.0)])
    assert sorted(tuple(r) for r in g.triangles(e).collect()) == [(1, 2, 3), (2, 3, 4)]


def test_graph_validation_pieces(spark):
    v, e = _graph(spark, [(1, 2, 1.0), (1, 2, 2.0), (2, 3, 1.0), (3, 3, 1.0), (4, 99, 1.0), (99, 1, 1.0)],
                  vertices=[1, 2, 3, 4, 5])
    dangling = sorted((r.src, r.dst, r.missing, r.rows) for r in g.dangling(v, e).collect())
    assert dangling == [(4, 99, "dst", 1), (99, 1, "src", 1)]
    assert [(r.vertex_id, r.rows) for r in g.self_loops(e).collect()] == [(3, 1)]
    assert [(r.src, r.dst, r.rows) for r in g.duplicate_edges(e).collect()] == [(1, 2, 2)]
    assert [r.vertex_id for r in g.isolated(v, e).collect()] == [5]


def test_parse_with_fallback_replaces_whole_row(spark):
    from tidepool.functions.parsing import parse_with_fallback
    # made-up socket lines: one good, one with a bad number, one with too few fields
    df = spark.createDataFrame([(" u1 , fail ",), ("u2,x,1",), ("u3",)], "line string")
    p = parse_with_fallback("line", [("user", "string"), ("status", "string")],
                            ["unknown", "fail"])
    got = [tuple(r[0]) for r in df.select(p).collect()]
    assert got[0] == ("u1", "fail", False)
    assert got[2] == ("unknown", "fail", True)


def test_window_apply_runs_user_function(spark):
    import pandas as pd
    from tidepool.operators.windows import window_apply
    df = _timed(spark, [(1, "k", 1, 5), (2, "k", 3, 1), (3, "k", 12, 7)],
                "id long, k string, sec long, v int")

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "n": [len(pdf)],
                             "spread": [int(pdf.v.max() - pdf.v.min())]})

    got = window_apply(df, ["k"], "ts", 10, spread, "k string, n long, spread long")
    assert sorted((r.n, r.spread) for r in got.collect()) == [(1, 0), (2, 4)]


def test_graph_csv_keeps_first_edge_without_header(spark, tmp_path):
    v_path, e_path = tmp_path / "v.csv", tmp_path / "e.csv"
    v_path.write_text("id,name\n1,a\n2,b\n")
    e_path.write_text("1,2,0.5\n2,1,1.5\n")
    v, e = g.read_graph_csv(spark, str(v_path), str(e_path))
    assert v.count() == 2 and e.count() == 2


def test_strict_parse_writes_nothing_on_a_bad_line(spark, sf_small, tmp_path):
    import pytest
    from tidepool.plans.sensors import write_parsed_strict
    out = tmp_path / "parsed"
    with pytest.raises(Exception, match="line_no"):
        write_parsed_strict(spark, sf_small, str(out))
    assert not (out / "_SUCCESS").exists()
    assert not list(out.glob("part-*")) if out.exists() else True


def test_sensor_line_validity_rules(spark):
    from tidepool.functions.parsing import sensor_fields
    # made-up raw lines covering padding, signs, decimals, overflow and field counts
    cases = {
        "ws_1,1709302211,22": True, " ws_1 , 1709302211 ,21 ": True, "ws_1,+5,-3": True,
        "ws_1,1-2,3": False, "ws_1,5,21.5": False, "ws_1,5,n/a": False, "ws_1,5,\t3": False,
        "ws_1,5,99999999999": False, "ws_1,5": False, "ws_1,5,3,3": False, ",5,3": False,
        " ,5,3": False, "": False, "id,ts,vc": False, "ws_1,5,3,": False, "ws_1,,3": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.ok for r in df.select("line", sensor_fields("line")["valid"].alias("ok")).collect()}
    assert got == cases


def test_components_of_a_chain_with_descending_ids(spark):
    n = 600
    chain = [(1, n)] + [(k, k - 1) for k in range(n, 2, -1)]
    e = spark.createDataFrame(chain, "src long, dst long")
    v = spark.range(1, n + 2).withColumnRenamed("id", "vertex_id")
    got = g.connected_components(v, e).groupBy("component").count().collect()
    assert {r["component"]: r["count"] for r in got} == {1: n, n + 1: 1}


def test_paths_have_no_length_limit(spark):
    e = spark.createDataFrame([(k, k + 1, 0.5) for k in range(60)], "src long, dst long, weight double")
    v = spark.range(62).withColumnRenamed("id", "vertex_id")
    dist = {r.vertex_id: r.distance for r in g.shortest_paths(v, e, 0).collect()}
    assert dist[60] == 30.0 and dist[61] is None
    levels = {r.vertex_id: r.depth for r in g.bfs_levels(v, e, 60).collect()}
    assert levels == {k: 60 - k for k in range(61)}
