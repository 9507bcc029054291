"""Concatenated values of overlapping windows: right across minutes, and grouped before the windows are made."""

import datetime as dt
import re

from tidepool.plans import sensors


def test_readings_are_shuffled_by_minute_not_by_window(spark, sf_small):
    plan = sensors.sensor_window_concat(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)) == ["sensor_id, minute"]


def test_windows_across_minutes_with_copies_and_odd_lines(spark, tmp_path):
    # Made-up lines: readings at both ends of minutes, before 1970, late, sent twice, and some that can't be read.
    sent = [("s%d" % (k % 2), t, k) for k, t in enumerate([59, 60, 61, 0, 119, 120, 80, 79, 40, 39, 180, -1, -20, -61, 60, 60])]
    sent += [sent[1], sent[1]]
    lines = [f"{s},{t},{vc}" for s, t, vc in sent] + [None, "", "s0,1", ",60,1", "s0,x,1"]
    at = dt.datetime(2024, 3, 1)
    rows = [(n, at - dt.timedelta(seconds=n % 3), line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_no bigint, ingest_ts timestamp_ntz, line string").write.parquet(f"{tmp_path}/sensor_lines.parquet")

    expected = {}
    for _, n in sorted((ingest, n) for n, ingest, _ in rows[:len(sent)]):
        sensor, t, vc = sent[n]
        for start in (t // 10 * 10 - back for back in (0, 10, 20)):
            expected.setdefault((sensor, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start)), []).append(str(vc))
    got = sensors.sensor_window_concat(spark, str(tmp_path)).collect()
    assert len(got) == len(expected) and all(r.window_end - r.window_start == dt.timedelta(seconds=30) for r in got)
    assert {(r.sensor_id, r.window_start): r.vc_list for r in got} == {k: ",".join(v) for k, v in expected.items()}
