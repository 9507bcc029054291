"""Column helpers on made-up edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions import jsonfns as J
from tidepool.functions import text
from tidepool.functions.parsing import sensor_fields
from tidepool.functions.text import java_trim, split_drop_trailing, ws_tokens
from tidepool.operators.sql import declare_table, insert_into, sql_on
from tidepool.plans.logins import parse_login_lines
from tidepool.sinks.files import write_delimited
from tidepool.sources.files import read_delimited


def test_json_fields_are_typed_strictly(spark):
    # made-up message payloads: valid, mistyped, truncated, not an object, null
    vals = ['{"id": 14, "name": "K\\"y é", "ts": "2024-03-12 09:45:14"}',
            '{"id": "15", "name": 3, "ts": "2024-03-12T09:45:14.000"}',
            '{"id": 16.5, "name": null}', '{"id": 123', "[1, 2]", None,
            '{"id": 7, "name": "x", "ts": "2024-02-30 10:00:00", "extra": [1]}']
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    v = J.parse("value")
    got = df.select(J.int_field(v, "id").alias("id"), J.str_field(v, "name").alias("name"),
                    J.sql_seconds_timestamp(J.str_field(v, "ts")).alias("ts")).collect()
    assert [tuple(r) for r in got] == [
        (14, 'K"y é', dt.datetime(2024, 3, 12, 9, 45, 14)), (None, None, None),
        (None, None, None), (None, None, None), (None, None, None), (None, None, None),
        (7, "x", None)]


def test_iso_millis_timestamps(spark):
    df = spark.createDataFrame([("2024-03-01T10:00:00.123",), ("2024-03-01 10:00:00",),
                                ("2024-03-01T10:00:00.12",)], "t string")
    got = [r[0] for r in df.select(J.iso_millis_timestamp("t")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10, 0, 0, 123000), None, None]


def test_array_and_object_fields(spark):
    df = spark.createDataFrame([('{"tags": ["b", 1, "a", "b"], "owner": {"name": "N"}}',),
                                ('{"tags": "x", "owner": "N"}',), ('{}',)], "body string")
    v = J.parse("body")
    got = df.select(F.array_sort(F.array_distinct(J.strings_of_array(v, "tags"))).alias("t"),
                    J.str_field(J.object_field(v, "owner"), "name").alias("o")).collect()
    assert [tuple(r) for r in got] == [(["a", "b"], "N"), ([], None), ([], None)]


def test_text_helpers(spark):
    # made-up lines with tabs, double spaces, trailing delimiters and control characters
    df = spark.createDataFrame([("  a\tb  c ",), ("",), (" \t ",), ("a,b,,",), (",,",), ("\x01x\x02",)],
                               "line string")
    got = df.select(ws_tokens("line").alias("t"), split_drop_trailing("line", ",").alias("s"),
                    java_trim("line").alias("j")).collect()
    assert got[0].t == ["a", "b", "c"] and got[1].t == [] and got[2].t == []
    assert got[3].s == ["a", "b"] and got[4].s == [] and got[1].s == []
    assert got[5].j == "x" and got[0].j == "a\tb  c"


def test_sql_views_and_declared_tables(spark, tmp_path):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    got = sql_on(spark, {"a_view": a}, "SELECT v FROM a_view WHERE id > 1").collect()
    assert [r.v for r in got] == ["y"]
    declare_table(spark, "declared_t", "id INT, v STRING", "parquet", str(tmp_path / "t"))
    insert_into(spark, "declared_t", "VALUES (3, 'z')")
    insert_into(spark, "declared_t", "SELECT id, v FROM a_view")
    assert spark.table("declared_t").count() == 3
    spark.sql("DROP TABLE declared_t")


def test_user_code_entry_points(spark):
    import pandas as pd
    from tidepool.functions.udfs import group_aggregate, partition_apply, vectorized
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "k string, v double")
    double = vectorized(lambda s: s * 2, "double")
    assert sorted(r[0] for r in df.select(double("v")).collect()) == [2.0, 6.0, 10.0]
    spread = group_aggregate(lambda s: float(s.max() - s.min()), "double")
    assert sorted(tuple(r) for r in df.groupBy("k").agg(spread("v")).collect()) == [("a", 2.0), ("b", 0.0)]
    calls = partition_apply(df, lambda b, h: b.assign(v=b.v + h), "k string, v double",
                            setup=lambda: 10.0)
    assert sorted(r.v for r in calls.collect()) == [11.0, 13.0, 15.0]


def test_time_helpers_ignore_the_session_zone(spark):
    from tidepool.functions.timefns import epoch_micros, format_ntz, seconds_between
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; stored wall-clock values must survive
        df = spark.createDataFrame([("2024-03-10 02:30:00.123456",), (None,)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t"))
        got = df.select(epoch_micros("t"), format_ntz("t", millis=True),
                        seconds_between(F.lit("2024-03-10 01:30:00").cast("timestamp_ntz"), "t")).collect()
        assert tuple(got[0]) == (1710037800123456, "2024-03-10 02:30:00.123", got[0][2])
        assert float(got[0][2]) == 3600.123456
        assert tuple(got[1]) == (None, None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_seconds_out_of_range_make_a_line_invalid(spark):
    lines = spark.createDataFrame([("s,9000000000000000,1",), ("s,253402300799,1",), ("s,-62135596801,1",)], "line string")
    assert [r[0] for r in lines.select(sensor_fields("line")["valid"]).collect()] == [False, True, False]


def test_delimited_text_keeps_blanks_and_edges(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, "\tx "), (4, 'a|"b"')]
    write_delimited(spark.createDataFrame(rows, "id int, v string"), str(tmp_path / "d"), sep="|")
    back = read_delimited(spark, str(tmp_path / "d"), "id int, v string", sep="|")
    assert sorted((r.id, r.v) for r in back.collect()) == rows


def test_login_lines_never_fail(spark):
    rows = [(1, "u1, success"), (2, "u1"), (3, "u1,"), (4, ""), (5, ",,"), (6, " a , b ,c"), (7, ",x")]
    got = parse_login_lines(spark.createDataFrame(rows, "attempt_id int, line string")).orderBy("attempt_id").collect()
    assert [(r.user, r.status, r.readable) for r in got] == [
        ("u1", "success", True), *[("unknown", "fail", False)] * 4, ("a", "b", True), ("", "x", True)]


def test_only_the_ends_of_a_text_are_trimmed(spark):
    # made-up texts with line breaks that a regular expression's end mark would skip
    df = spark.createDataFrame([("a b \r",), (" a \u2028",), ("\t \ta\t \t",), (" \n ",), (None,)], "s string")
    got = [tuple(r) for r in df.select(text.ws_tokens("s"), text.trim_spaces_tabs("s"), text.java_trim("s")).collect()]
    assert got == [(["a", "b", "\r"], "a b \r", "a b"), (["a", "\u2028"], "a \u2028", "a \u2028"), (["a"], "a", "a"), (["\n"], "\n", ""), (None, None, None)]


def test_many_empty_fields_are_dropped_fast(spark):
    df = spark.createDataFrame([("a,,b,,",), ("," * 100_000,), ("," * 100_000 + "x",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(F.size(text.split_drop_trailing("s", ","))).collect()] == [3, 0, 100_001, 0, None]
