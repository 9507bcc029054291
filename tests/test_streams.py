"""Streaming jobs against their batch definitions, including a stop and restart."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tidepool.functions.text import ws_tokens
from oracle import assert_matches, rows_of
from tidepool.plans import activity, sensors, streams, topics, words
from tidepool.sources.tables import read_table
from tidepool.streaming import jobs
from tidepool.streaming.intersection import intersect_streams, read_common_keys, report_common_keys
from tidepool.streaming.rematch import read_alerts
from tidepool.streaming.rollup import keep_hourly_summary, read_hourly_summary
from tidepool.streaming.sessions import keep_sessions, read_sessions
from tidepool.streaming.trend import count_by_name, read_counts
from tidepool.streaming.windows import top_n_per_window_stream


def _split_into_files(spark, folder, table, parts, order_col):
    """Copy a table into ``parts`` files (in order of ``order_col``) to feed a file stream."""
    root = tempfile.mkdtemp(prefix=f"{table}-parts-")
    df = read_table(spark, folder, table)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(root, f"p{i}"))
    return root, df.schema


def test_sensor_ingest_survives_restart(spark, sf_small):
    src, schema = _split_into_files(spark, sf_small, "sensor_lines", 4, "line_no")
    out = tempfile.mkdtemp(prefix="ingest-")
    feed = os.path.join(out, "feed")
    os.makedirs(feed)
    # first run sees two files, the restart sees all four
    for names in (["p0", "p1"], ["p2", "p3"]):
        for n in names:
            shutil.copytree(os.path.join(src, n), os.path.join(feed, n))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*")
        jobs.ingest_sensor_lines(stream, f"{out}/readings", f"{out}/quarantine", f"{out}/ckpt")
    got = spark.read.parquet(f"{out}/readings").drop("batch")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    expected = sensors.readings(spark, sf_small)
    assert got.count() == expected.count()
    assert got.select("line_no").distinct().count() == got.count()
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    total = read_table(spark, sf_small, "sensor_lines").count()
    assert got.count() + quarantined.count() == total


def test_top_values_stream_matches_batch_on_closed_windows(spark, sf_small):
    base = tempfile.mkdtemp(prefix="topvc-")
    schema = read_table(spark, sf_small, "sensor_lines").schema
    lines = spark.readStream.schema(schema).parquet(os.path.join(sf_small, "sensor_lines.parque[t]"))
    from tidepool.functions.parsing import valid_readings
    r = valid_readings(lines)
    top_n_per_window_stream(r, "event_ts", "vc", "10 seconds", "5 seconds", "3 seconds", 2,
                            f"{base}/out", f"{base}/ckpt")
    got = spark.read.parquet(f"{base}/out").drop("batch")
    # in a single micro-batch nothing is late; compare with the batch ranking of all readings
    counts = (sensors.readings(spark, sf_small).transform(
        lambda d: d.withColumn("w", F.window("event_ts", "10 seconds", "5 seconds")))
        .groupBy(F.col("w.end").alias("window_end"), "vc").agg(F.count(F.lit(1)).alias("cnt")))
    exp = sensors.top_vc(counts).select("window_end", "rank", "vc", "cnt")
    closed = got.agg(F.max("window_end")).first()[0]
    got_rows = sorted(tuple(r) for r in got.select(
        F.col("window_end").cast("timestamp_ntz"), "rank", "vc", "cnt").collect())
    exp_rows = sorted(tuple(r) for r in exp.where(F.col("window_end") <= F.lit(closed)).collect())
    assert got_rows and got_rows == exp_rows


def test_login_alerts_once_each(spark, sf_small):
    got = streams.login_alert_stream(spark, sf_small)
    assert got.count() == got.select("fail_id").distinct().count()


def _feed(spark, base, schema, batches, run):
    """Give each list of rows as a new file to ``run(stream)``, which is restarted every time."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/feed/p{i}")
        run(spark.readStream.schema(schema).parquet(f"{base}/feed/*"))


def _at(seconds):
    return dt.datetime(2024, 3, 1, 10) + dt.timedelta(seconds=seconds)


def test_common_keys_of_two_streams_keep_their_smallest_times(spark):
    base = tempfile.mkdtemp(prefix="common-")
    schema = "user_id string, event_ts timestamp_ntz"
    # made-up visits: days apart, repeated, and with an earlier time in a later file
    left = [[("a", _at(500)), ("b", _at(1))], [("a", _at(900_000)), (None, _at(2))], [("a", _at(7)), ("c", _at(3))]]
    right = [[("c", _at(50))], [("a", _at(90)), ("a", _at(80))], [("a", _at(85)), (None, _at(1))]]
    for i in range(3):
        for name, rows in (("left", left), ("right", right)):
            spark.createDataFrame(rows[i], schema).coalesce(1).write.parquet(f"{base}/{name}/p{i}")
        sides = [spark.readStream.schema(schema).parquet(f"{base}/{name}/*") for name in ("left", "right")]
        intersect_streams(*sides, "user_id", "event_ts", f"{base}/out", f"{base}/ckpt")
    got = sorted(tuple(r) for r in read_common_keys(spark, f"{base}/out", "user_id").collect())
    assert got == [("a", _at(7), _at(80)), ("c", _at(3), _at(50))]


def test_word_counts_go_on_after_a_restart(spark):
    base = tempfile.mkdtemp(prefix="words-")
    # made-up lines; the second and third file arrive after restarts
    batches = [[(1, _at(1), "a b a")], [(2, _at(2), "b"), (3, _at(3), None)], [(4, _at(4), "a c")]]
    _feed(spark, base, "line_id long, ingest_ts timestamp_ntz, line string", batches, lambda s: jobs.count_words(s, f"{base}/out", f"{base}/ckpt"))
    got = sorted((r.line_id, r.position, r.word, r.cnt) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (2, 0, "b", 2), (4, 0, "a", 3), (4, 1, "c", 1)]


def test_top_values_of_a_window_fed_over_a_restart(spark):
    base = tempfile.mkdtemp(prefix="top-")
    start = int(_at(0).replace(tzinfo=dt.timezone.utc).timestamp())

    def line(i, second, vc):
        return (i, _at(second), f"s1,{start + second},{vc}")

    # made-up readings: the first window's values come in two files, and the last one closes it
    batches = [[line(1, 0, 21), line(2, 1, 22)], [line(3, 2, 22), line(4, 3, 23)], [line(5, 60, 9)]]
    _feed(spark, base, "line_no long, ingest_ts timestamp_ntz, line string", batches, lambda s: jobs.rank_sensor_values(s, f"{base}/out", f"{base}/ckpt"))
    got = sorted((r.window_end, r.rank, r.vc, r.cnt) for r in spark.read.parquet(f"{base}/out").collect())
    closed = [(_at(end), rank, vc, n) for end in (5, 10) for rank, vc, n in ((1, 22, 2), (2, 21, 1))]
    assert got == closed
    whole = sorted(tuple(r) for r in jobs.read_ranking(spark, f"{base}/out", f"{base}/ckpt").collect())
    assert whole == closed + [(_at(65), 1, 9, 1), (_at(70), 1, 9, 1)]


def _feed_table(spark, folder, name, order, parts, run):
    """Give a recorded table in ``parts`` files, cut in the order of arrival, to ``run``, restarted for every file."""
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    rows, base = table.orderBy(*order).collect(), tempfile.mkdtemp(prefix="cut-")
    cut = [rows[i * len(rows) // parts:(i + 1) * len(rows) // parts] for i in range(parts)]
    _feed(spark, base, table.schema, cut, lambda stream: run(stream, base))
    return base


def test_live_ranking_does_not_depend_on_batches(spark, sf_small):
    base = _feed_table(spark, sf_small, "sensor_lines", ["ingest_ts", "line_no"], 4, lambda s, b: jobs.rank_sensor_values(s, f"{b}/out", f"{b}/ckpt"))
    assert rows_of(jobs.read_ranking(spark, f"{base}/out", f"{base}/ckpt")) == rows_of(sensors.sensor_top_vc_per_window(spark, sf_small))


def test_silence_alerts_do_not_depend_on_batches(spark, sf_small):
    base = _feed_table(spark, sf_small, "user_activity", ["ingest_ts", "event_id"], 3, lambda s, b: jobs.silence_alerts(spark, s, b, f"{b}/ckpt"))
    expected = activity.inactivity_timeout(spark, sf_small).select("event_id", "user_id", "timeout_ts")
    assert rows_of(jobs.read_silence_alerts(spark, base).drop("alert")) == rows_of(expected)


def test_sessions_do_not_depend_on_batches(spark, sf_small):
    def run(stream, base):
        keep_sessions(spark, stream, "user_id", "event_ts", "event_id", "event_type", 300, f"{base}/sessions", f"{base}/ckpt")

    base = _feed_table(spark, sf_small, "user_activity", ["ingest_ts", "event_id"], 3, run)
    assert_matches(streams.user_sessions(read_sessions(spark, f"{base}/sessions")), sf_small, streams.USER_SESSIONS_STREAM_SQL)


def test_late_names_reach_earlier_facts(spark):
    base = tempfile.mkdtemp(prefix="trend-")
    schema = "key int, at timestamp_ntz, name string"
    # made-up facts and names; the name of key 1 comes after its facts, and a later name must not change them
    facts = [[(1, _at(10), None), (2, _at(10), None)], [(1, _at(100_000), None)], [(None, _at(5), None), (1, _at(200_000), None)]]
    names = [[(2, _at(0), "two")], [(1, _at(10), "one")], [(1, _at(150_000), "new"), (2, _at(50_000), "other")]]
    for i in range(3):
        for name, rows in (("facts", facts), ("names", names)):
            spark.createDataFrame(rows[i], schema).coalesce(1).write.parquet(f"{base}/{name}/p{i}")
        sides = [spark.readStream.schema(schema).parquet(f"{base}/{name}/*") for name in ("facts", "names")]
        count_by_name(spark, *sides, "none", base + "/out", f"{base}/ckpt")
    got = sorted((str(r.day), r.name, r.n) for r in read_counts(spark, base + "/out").collect())
    assert got == [("2024-03-01", "none", 1), ("2024-03-01", "one", 1), ("2024-03-01", "two", 1), ("2024-03-02", "one", 1), ("2024-03-03", "new", 1)]


def test_sql_rows_are_appended_once_over_restarts(spark, sf_small):
    query = "SELECT event_id, upper(event_type) AS kind FROM activity WHERE event_type LIKE '%w%'"
    base = _feed_table(spark, sf_small, "user_activity", ["ingest_ts", "event_id"], 3, lambda s, b: jobs.query_stream(s, "activity", query, f"{b}/out", f"{b}/ckpt"))
    rows = spark.read.parquet(f"{sf_small}/user_activity.parquet").where("event_type like '%w%'").selectExpr("event_id", "upper(event_type)")
    assert rows_of(spark.read.parquet(f"{base}/out")) == rows_of(rows)


def test_common_keys_are_reported_once(spark):
    base = tempfile.mkdtemp(prefix="once-")
    schema = "user_id string, ingest_ts timestamp_ntz"
    # made-up visits in the order of arrival; "a" and "b" recur after they were reported
    left = [[("a", _at(5)), ("a", _at(3)), ("b", _at(6))], [("a", _at(20)), (None, _at(21))], [("b", _at(40)), ("d", _at(41))]]
    right = [[("c", _at(1))], [("a", _at(15)), ("a", _at(12)), ("b", _at(16))], [("b", _at(50)), (None, _at(51)), ("c", _at(52))]]
    for i in range(3):
        for name, rows in (("left", left), ("right", right)):
            spark.createDataFrame(rows[i], schema).coalesce(1).write.parquet(f"{base}/{name}/p{i}")
        sides = [spark.readStream.schema(schema).parquet(f"{base}/{name}/*") for name in ("left", "right")]
        report_common_keys(*sides, "user_id", "ingest_ts", f"{base}/out", f"{base}/ckpt")
    assert rows_of(spark.read.parquet(f"{base}/out")) == [("a", _at(12)), ("b", _at(16))]


def test_late_success_replaces_the_alert(spark):
    base = tempfile.mkdtemp(prefix="late-success-")
    schema = "attempt_id long, user_id string, status string, event_ts timestamp_ntz, ingest_ts timestamp_ntz"
    # made-up attempts: an earlier success arrives after the alert that names a later one
    batches = [[(1, "u", "fail", _at(0), _at(1)), (2, "u", "success", _at(200), _at(201))],
               [(3, "u", "success", _at(100), _at(900))], [(4, "v", "fail", _at(0), _at(901))]]
    _feed(spark, base, schema, batches, lambda s: jobs.login_alerts(spark, s, base, f"{base}/ckpt"))
    alert, = read_alerts(spark, base).collect()
    assert (alert.fail_id, alert.alert) == (1, "user u failed at 2024-03-01 10:00:00.000 and succeeded at 2024-03-01 10:01:40.000")


def test_late_payment_withdraws_the_alert_line(spark):
    base = tempfile.mkdtemp(prefix="late-payment-")
    schema = "payment_id long, account_id string, amount double, currency string, event_ts timestamp_ntz, ingest_ts timestamp_ntz"

    def paid(i, account, amount, second):
        return (i, account, amount, "EUR", _at(second), _at(second))

    # made-up payments: a small one arrives late between two large ones, on a day with no other alert
    batches = [[paid(1, "a", 6000.0, 0), paid(2, "a", 7000.0, 5), paid(3, "b", 6000.0, 90_000), paid(4, "b", 6000.0, 90_002)],
               [paid(5, "a", 10.0, 3), paid(3, "b", 6000.0, 90_000)]]
    texts = []
    _feed(spark, base, schema, batches, lambda s: texts.append(jobs.payment_alerts(spark, s, base, f"{base}/ckpt")))
    lines = [sorted(r.value for r in spark.read.text(t).collect()) for t in texts]
    last = "ALERT account b: 3 then 4 within 2.000 s"
    assert lines == [["ALERT account a: 1 then 2 within 5.000 s", last], [last]]


def test_messages_delivered_again_after_a_restart_are_copied_once(spark):
    base = tempfile.mkdtemp(prefix="copy-")
    schema = "topic string, partition int, msg_offset long, msg_key string, value string, publish_ts timestamp_ntz"

    def message(partition, offset):
        return ("profiles", partition, offset, None, '{"id": %d, "name": "n"}' % (offset + 200), _at(offset % 1000))

    batches = [[message(0, 1), message(0, 1), message(1, 1)], [message(0, 1), message(0, 2_000_001)], [message(1, 1), message(0, 2_000_001), message(1, 2)]]
    _feed(spark, base, schema, batches, lambda s: topics.copy_messages_stream(s, f"{base}/copy", f"{base}/ckpt-copy"))
    expected = [(0, 1), (0, 2_000_001), (1, 1), (1, 2)]
    assert sorted((r.partition, r.msg_offset) for r in spark.read.parquet(f"{base}/copy").collect()) == expected
    for _ in range(2):      # the second run finds nothing new
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/feed/*")
        topics.relay_profiles_stream(stream, f"{base}/relay", f"{base}/ckpt-relay")
    assert sorted((r.partition, r.msg_offset) for r in spark.read.parquet(f"{base}/relay").collect()) == expected


def test_late_rows_still_raise_alerts_once(spark):
    base = tempfile.mkdtemp(prefix="late-")
    feed = os.path.join(base, "feed")
    schema = "attempt_id long, user_id string, status string, event_ts timestamp_ntz, ingest_ts timestamp_ntz"
    t0 = dt.datetime(2024, 3, 1, 10, 0, 0)
    s = lambda sec: t0 + dt.timedelta(seconds=sec)
    # made-up attempts: the success arrives first, its failure arrives much later
    first = [(1, "u1", "success", s(100), s(101)), (2, "u2", "fail", s(0), s(1)),
             (3, "u2", "success", s(60), s(61))]
    late = [(4, "u1", "fail", s(30), s(5000)), (5, "u3", "fail", s(10), s(5001))]
    for i, rows in enumerate([first, late]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(feed, f"p{i}"))
        stream = spark.readStream.schema(schema).parquet(f"{feed}/*")
        jobs.login_alerts(spark, stream, base, f"{base}/ckpt")
    got = sorted((r.fail_id, r.user_id) for r in read_alerts(spark, base).collect())
    assert got == [(2, "u2"), (4, "u1")]


def test_a_frequent_word_is_counted_by_many_tasks(spark):
    base = tempfile.mkdtemp(prefix="hot-word-")
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(hours=i), "hot hot") for i in range(80)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        _feed(spark, base, "line_id long, ingest_ts timestamp_ntz, line string", [rows[:40], rows[40:]],
              lambda stream: jobs.count_words(stream, f"{base}/out", f"{base}/ckpt"))
    finally:
        spark.conf.set(key, "true")
    got = spark.read.parquet(f"{base}/out").withColumn("file", F.input_file_name()).orderBy("line_id", "position").collect()
    assert [r.cnt for r in got] == list(range(1, 161))
    assert len({r.file for r in got if r.line_id >= 40}) > 1


def test_hourly_summary_counts_copies_once_over_batches(spark):
    base = tempfile.mkdtemp(prefix="hourly-")
    # made-up lines: a copy in a later batch, a late reading, the last second before 1970 and lines that are no readings
    batches = [[(1, "a,3600,5"), (2, " a , 3600 , 5 "), (3, "a,7199,9"), (4, "a,x,1"), (5, None)],
               [(6, "a,7200,1"), (7, "a,3600,5"), (8, "b,-1,2")], [(9, "a,3601,-2"), (10, ""), (11, "a,7199,9")]]
    _feed(spark, base, "line_no long, line string", batches, lambda s: keep_hourly_summary(spark, s, base, f"{base}/ckpt"))
    first = dt.datetime(1970, 1, 1)
    hours = [first + dt.timedelta(hours=h) for h in (-1, 1, 2)]
    assert rows_of(read_hourly_summary(spark, base)) == [("a", hours[1], 3, -2, 9, 4.0), ("a", hours[2], 1, 1, 1, 1.0), ("b", hours[0], 1, 2, 2, 2.0)]
    assert rows_of(spark.read.parquet(f"{base}/quarantine").select("line_no", "text")) == [(10, ""), (4, "a,x,1"), (5, None)]
