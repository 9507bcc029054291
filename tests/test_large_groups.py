"""Jobs that must spread one large group over many tasks, and jobs that must not keep or repeat what is large."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tidepool.operators.graph import lists_so_far
from tidepool.operators.windows import gap_sessions
from tidepool.plans import sensors, streams, topics


def test_click_report_is_made_once(spark, sf_small):
    report = topics.profile_click_report(spark, sf_small)
    assert report.count() and not [f for f in report.inputFiles() if "topic_messages" in f]


def test_lists_of_a_hub_are_made_by_many_tasks(spark):
    edges = spark.range(47).select(F.lit(1).cast("long").alias("src"), (F.col("id") % 7).alias("dst"), (F.col("id") * 3).alias("seq"))
    got = lists_so_far(edges, block_edges=5).withColumn("task", F.spark_partition_id()).orderBy("seq").collect()
    targets = [i % 7 for i in range(47)]
    assert [(x.seq, x.dst, x.position, x.neighbours) for x in got] == [(i * 3, targets[i], i + 1, targets[:i + 1]) for i in range(47)]
    assert len({x.task for x in got}) > 1


@pytest.mark.parametrize("job", [streams.sensor_readings_ingest, streams.sensor_hourly_rollup])
def test_raw_lines_are_not_kept_in_memory(spark, sf_small, monkeypatch, job):
    kept, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: kept.extend(df.columns) or persist(df, *level))
    assert job(spark, sf_small).count() and "line" not in kept


def test_sessions_are_made_by_many_tasks(spark):
    # three sessions a key; the middle one does not touch the ends of its bucket
    rows = spark.range(60).select((F.col("id") % 20).alias("k"), F.col("id"), F.timestamp_seconds(F.floor(F.col("id") / 20) * 60).cast("timestamp_ntz").alias("ts"))
    got = gap_sessions(rows, ["k"], "ts", ["id"], 10, [F.count(F.lit(1)).alias("n")]).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((x.k, x.session_start.minute, x.n) for x in got) == [(k, m, 1) for k in range(20) for m in range(3)]
    assert len({x.task for x in got if x.session_start.minute == 1}) > 1


@pytest.mark.parametrize("job", [sensors.sensor_ingest_sessions, sensors.sensor_session_sum])
def test_readings_of_sessions_are_dealt_to_a_fixed_number_of_tasks(spark, sf_small, job):
    assert "REPARTITION_BY_NUM" in job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
