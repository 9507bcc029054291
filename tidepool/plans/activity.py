"""User-activity jobs: per-user counts, daily paths and session patterns.

Event types compare exactly ('LOGIN' or null match no step but are still events). Events of a user
are ordered by ``(event_ts, event_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.udfs import Average, merged_aggregate
from tidepool.operators.patterns import first_later, not_followed_within, strict_sequence
from tidepool.sources.tables import read_table

KEYS = ["user_id"]
TIEBREAK = ["event_id"]
SILENCE_SECONDS = 300


def activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_activity").select(
        "event_id", "user_id", "event_type", "event_ts")


def _is(t: str):
    return F.col("event_type") == t


def activity_counts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: all events, events with a type, and distinct types."""
    return activity(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count("event_type").alias("typed"),
        F.countDistinct("event_type").alias("types"))


def daily_activity_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day: event count and the ordered path of types joined by '>' (null as '?')."""
    a = activity(spark, folder)
    steps = F.array_sort(F.collect_list(F.struct(
        "event_ts", "event_id", F.coalesce("event_type", F.lit("?")).alias("t"))))
    return a.groupBy("user_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(steps, lambda x: x["t"]), ">").alias("path"))


def pair_matches(a: DataFrame, first: str, second: str, within_seconds: float | None):
    m = strict_sequence(a, KEYS, "event_ts", TIEBREAK, [_is(first), _is(second)],
                        carry=["event_id"], within_seconds=within_seconds)
    return m.select("user_id", F.col("event_id").alias("id1"), F.col("step2.event_id").alias("id2"),
                    F.col("event_ts").alias("ts1"), F.col("step2.event_ts").alias("ts2"))


def too_fast_exam_submit(spark: SparkSession, folder: str) -> DataFrame:
    """An exam start directly followed by its submit within 3 seconds."""
    m = pair_matches(activity(spark, folder), "start", "submit", 3)
    return m.select("user_id", F.col("id1").alias("start_id"), F.col("id2").alias("submit_id"),
                    F.col("ts1").alias("start_ts"), F.col("ts2").alias("submit_ts"))


def login_then_withdraw(spark: SparkSession, folder: str) -> DataFrame:
    """A login directly followed by a withdrawal within 5 minutes."""
    m = pair_matches(activity(spark, folder), "login", "withdraw", 300)
    return m.select("user_id", F.col("id1").alias("login_id"), F.col("id2").alias("withdraw_id"),
                    F.col("ts1").alias("login_ts"), F.col("ts2").alias("withdraw_ts"))


def sequence_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Three directly consecutive events: login, start, submit (no time limit)."""
    m = strict_sequence(activity(spark, folder), KEYS, "event_ts", TIEBREAK,
                        [_is("login"), _is("start"), _is("submit")], carry=["event_id"])
    return m.select("user_id", F.col("event_id").alias("first_id"),
                    F.col("step2.event_id").alias("second_id"),
                    F.col("step3.event_id").alias("third_id"),
                    F.col("event_ts").alias("first_ts"), F.col("step3.event_ts").alias("third_ts"))


def sequence_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """Login, then the first later start, then the first submit after that start."""
    a = activity(spark, folder)
    sub = F.struct(F.col("event_id").alias("id"), F.col("event_ts").alias("ts"))
    a = first_later(a, KEYS, "event_ts", TIEBREAK, _is("submit"), sub, "_submit")
    start = F.struct(F.col("event_id").alias("id"), F.col("_submit").alias("submit"))
    a = first_later(a, KEYS, "event_ts", TIEBREAK, _is("start"), start, "_start")
    return a.where(_is("login") & F.col("_start.submit").isNotNull()).select(
        "user_id", F.col("event_id").alias("login_id"), F.col("_start.id").alias("start_id"),
        F.col("_start.submit.id").alias("submit_id"), F.col("event_ts").alias("login_ts"),
        F.col("_start.submit.ts").alias("submit_ts"))


def silences(a: DataFrame, horizon: Column) -> DataFrame:
    """View or interaction events followed by no event of the user for 5 minutes, as known at ``horizon``."""
    return not_followed_within(a, KEYS, "event_ts", TIEBREAK, _is("view") | _is("interaction"), SILENCE_SECONDS, horizon)


def silence_text(user: str) -> Column:
    return F.concat(F.lit("User "), user, F.lit(" session has timed out."))


def inactivity_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """View or interaction events followed by no event of the user for 5 minutes."""
    a = activity(spark, folder)
    # One row, so the cross join below is a broadcast of a single value.
    horizon = a.agg(F.max("event_ts").alias("_horizon"))
    a = a.crossJoin(F.broadcast(horizon))
    return silences(a, F.col("_horizon")).select("event_id", "user_id", "event_type", "event_ts", "timeout_ts")


def custom_aggregate_per_user(spark: SparkSession, folder: str, aggregate: object = Average()) -> DataFrame:
    """A caller's own aggregate over the event values of each user; the average unless given."""
    return merged_aggregate(read_table(spark, folder, "events"), "user_id", "value", aggregate)


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

_NEXT = """n AS (
  SELECT *, lead(event_id) OVER w AS id2, lead(event_ts) OVER w AS ts2, lead(event_type) OVER w AS t2,
         lead(event_id, 2) OVER w AS id3, lead(event_ts, 2) OVER w AS ts3, lead(event_type, 2) OVER w AS t3
  FROM user_activity WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
)"""

ACTIVITY_COUNTS_PER_USER_SQL = """
SELECT user_id, count(*) AS events, count(event_type) AS typed, count(DISTINCT event_type) AS types
FROM user_activity GROUP BY user_id"""

DAILY_ACTIVITY_PATHS_SQL = """
SELECT user_id, CAST(event_ts AS DATE) AS day, count(*) AS n,
       string_agg(coalesce(event_type, '?'), '>' ORDER BY event_ts, event_id) AS path
FROM user_activity GROUP BY ALL"""

TOO_FAST_EXAM_SUBMIT_SQL = f"""WITH {_NEXT}
SELECT user_id, event_id AS start_id, id2 AS submit_id, event_ts AS start_ts, ts2 AS submit_ts
FROM n WHERE event_type = 'start' AND t2 = 'submit' AND ts2 <= event_ts + INTERVAL 3 SECOND"""

LOGIN_THEN_WITHDRAW_SQL = f"""WITH {_NEXT}
SELECT user_id, event_id AS login_id, id2 AS withdraw_id, event_ts AS login_ts, ts2 AS withdraw_ts
FROM n WHERE event_type = 'login' AND t2 = 'withdraw' AND ts2 <= event_ts + INTERVAL 5 MINUTE"""

SEQUENCE_STRICT_SQL = f"""WITH {_NEXT}
SELECT user_id, event_id AS first_id, id2 AS second_id, id3 AS third_id, event_ts AS first_ts,
       ts3 AS third_ts
FROM n WHERE event_type = 'login' AND t2 = 'start' AND t3 = 'submit'"""

SEQUENCE_RELAXED_SQL = """
WITH e AS (SELECT * FROM user_activity),
s AS (
  SELECT l.event_id AS login_id, arg_min(x.event_id, (x.event_ts, x.event_id)) AS start_id
  FROM e l JOIN e x ON x.user_id = l.user_id AND x.event_type = 'start'
   AND (x.event_ts, x.event_id) > (l.event_ts, l.event_id)
  WHERE l.event_type = 'login' GROUP BY l.event_id
),
b AS (
  SELECT st.event_id AS start_id, arg_min(x.event_id, (x.event_ts, x.event_id)) AS submit_id
  FROM e st JOIN e x ON x.user_id = st.user_id AND x.event_type = 'submit'
   AND (x.event_ts, x.event_id) > (st.event_ts, st.event_id)
  WHERE st.event_type = 'start' GROUP BY st.event_id
)
SELECT l.user_id, s.login_id, s.start_id, b.submit_id, l.event_ts AS login_ts, sb.event_ts AS submit_ts
FROM s JOIN b USING (start_id) JOIN e l ON l.event_id = s.login_id JOIN e sb ON sb.event_id = b.submit_id"""

INACTIVITY_TIMEOUT_SQL = f"""WITH {_NEXT}
SELECT event_id, user_id, event_type, event_ts, event_ts + INTERVAL 5 MINUTE AS timeout_ts
FROM n WHERE event_type IN ('view', 'interaction')
  AND ((ts2 IS NULL AND event_ts + INTERVAL 5 MINUTE <= (SELECT max(event_ts) FROM user_activity))
       OR ts2 > event_ts + INTERVAL 5 MINUTE)"""

CUSTOM_AGGREGATE_PER_USER_SQL = "SELECT user_id, avg(value) AS result FROM events GROUP BY user_id"
