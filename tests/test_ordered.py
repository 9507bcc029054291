import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.functions.timefns import time_bucket
from tidepool.operators.ordered import Running, following, running


def _events(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # made-up events: a hot key "a", a few cold ones, ties in ts, some null values
        key = "a" if rnd.random() < 0.5 else rnd.choice(["b", "c", "d"])
        ts = rnd.randint(0, 4000)
        val = None if rnd.random() < 0.1 else rnd.randint(-5, 20)
        rows.append((i, key, ts, val))
    df = spark.createDataFrame(rows, "id long, k string, sec long, v int")
    return df.withColumn("ts", F.timestamp_add("SECOND", "sec", F.lit("1970-01-01").cast("timestamp_ntz")))


def test_running_matches_plain_window(spark):
    df = _events(spark)
    bucket = time_bucket("ts", 300)
    got = running(df, ["k"], ["ts", "id"], bucket, [
        Running("s", "sum", F.col("v")), Running("n", "count", F.col("v")),
        Running("mn", "min", F.struct("v", "id")), Running("mx", "max", F.col("v"))])
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("id", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("n"),
                    F.min(F.struct("v", "id")).over(w).alias("mn"), F.max("v").over(w).alias("mx"))
    assert sorted(got.select("id", "s", "n", "mn", "mx").collect()) == sorted(exp.collect())


def test_running_exclusive_descending_and_global(spark):
    df = _events(spark, seed=3)
    bucket = time_bucket("ts", 250)
    got = running(df, [], ["ts", "id"], bucket, [Running("m", "max", F.col("v"))],
                  inclusive=False, descending=True)
    w = Window.orderBy(F.desc("ts"), F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    exp = df.select("id", F.max("v").over(w).alias("m"))
    assert sorted(got.select("id", "m").collect()) == sorted(exp.collect())


def test_following_matches_lead(spark):
    df = _events(spark, n=400, seed=11)
    bucket = time_bucket("ts", 120)
    got = following(df, ["k"], ["ts", "id"], bucket, F.struct("id", "v"), k=3)
    w = Window.partitionBy("k").orderBy("ts", "id")
    rec = F.struct("id", "v")
    exp = df.select("id", *[F.lead(rec, j).over(w).alias(f"next{j}") for j in (1, 2, 3)])
    assert sorted(got.select("id", "next1", "next2", "next3").collect()) == sorted(exp.collect())


def test_bucket_width_does_not_change_results(spark, sf_small):
    from tidepool.plans import payments, sensors
    a = sorted(payments.running_spend(spark, sf_small, bucket_seconds=7).collect())
    b = sorted(payments.running_spend(spark, sf_small, bucket_seconds=86400 * 30).collect())
    assert a == b
    c = sorted(sensors.sensor_session_sum(spark, sf_small, bucket_seconds=5).collect())
    d = sorted(sensors.sensor_session_sum(spark, sf_small, bucket_seconds=86400 * 30).collect())
    assert c == d


def test_global_rank_with_composite_buckets(spark):
    rnd = random.Random(1)
    # made-up amounts where one value is very common
    rows = [(i, 5000.0 if rnd.random() < 0.4 else float(rnd.randint(0, 9000))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, amount double")
    # the bucket must be monotone in the order: the exact amount, then an id range
    bucket = F.struct((-F.col("amount")).alias("neg"), F.shiftright("id", 4).alias("ids"))
    got = running(df, [], [F.col("amount").desc(), F.col("id").asc()], bucket,
                  [Running("rank", "count", F.lit(1))])
    exp = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert {r.id: r.rank for r in got.collect()} == exp
