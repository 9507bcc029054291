"""The streaming jobs run over recorded tables: replay a table as a stream into fresh outputs in
the shared scratch area, then read the outputs back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans import activity, catalog, sensors, words
from tidepool.session import new_scratch_dir
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming import jobs
from tidepool.streaming.intersection import report_common_keys
from tidepool.streaming.rematch import read_alerts
from tidepool.streaming.rollup import keep_hourly_summary, read_hourly_summary
from tidepool.streaming.sessions import keep_sessions, read_sessions
from tidepool.streaming.trend import count_by_name, read_counts


def sensor_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings after streaming ingest (the quarantine sits beside them)."""
    base = new_scratch_dir(spark, "sensor-ingest")
    jobs.ingest_sensor_lines(stream_table(spark, folder, "sensor_lines"), f"{base}/readings",
                             f"{base}/quarantine", f"{base}/checkpoint")
    return (spark.read.parquet(f"{base}/readings")
            .select("line_no", "sensor_id", "event_ts", "vc", "ingest_ts"))


def login_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Failure-then-success alert texts from the login attempts consumed as a stream."""
    base = new_scratch_dir(spark, "login-alerts")
    jobs.login_alerts(spark, stream_table(spark, folder, "login_attempts"), base,
                      f"{base}/checkpoint")
    return read_alerts(spark, base).select("fail_id", "user_id", "alert")


def payment_alert_text(spark: SparkSession, folder: str) -> DataFrame:
    """High-value pair alert lines from the payments consumed as a stream."""
    base = new_scratch_dir(spark, "payment-alerts")
    jobs.payment_alerts(spark, stream_table(spark, folder, "payments"), base, f"{base}/checkpoint")
    return read_alerts(spark, base).select("first_id", "line")


def login_attempts_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Login attempts written to a table with a required status column, read back."""
    out = new_scratch_dir(spark, "logins-not-null")
    a = read_table(spark, folder, "login_attempts").select(
        "attempt_id", "user_id", "status", "event_ts")
    jobs.drop_null_and_write(a, ["status"], out)
    return spark.read.parquet(out)


def running_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the lines with its count so far, from a stream with one counter per word."""
    base = new_scratch_dir(spark, "live-words")
    jobs.count_words(stream_table(spark, folder, "word_lines"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema("line_id long, position int, word string, cnt long").parquet(f"{base}/out").drop("batch")


def stream_top_vc_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The two most frequent sensor values of each sliding window, appended by a stream when the window closes."""
    base = new_scratch_dir(spark, "live-top-vc")
    jobs.rank_sensor_values(stream_table(spark, folder, "sensor_lines"), f"{base}/out", f"{base}/checkpoint")
    return jobs.read_ranking(spark, f"{base}/out", f"{base}/checkpoint")


def intersect_streams_live(spark: SparkSession, folder: str) -> DataFrame:
    """User ids, each reported once as soon as both the login stream and the activity stream have seen it."""
    base = new_scratch_dir(spark, "seen-by-both")
    report_common_keys(stream_table(spark, folder, "login_attempts"), stream_table(spark, folder, "user_activity"), "user_id", "ingest_ts",
                       f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema("user_id string, both_seen_ts timestamp_ntz").parquet(f"{base}/out")


EVEN_EVENTS = "SELECT event_id, user_id, event_type, event_ts FROM activity WHERE event_id % 2 = 0"


def sql_on_live_stream(spark: SparkSession, folder: str, query: str = EVEN_EVENTS) -> DataFrame:
    """The rows of the caller's SQL query over the live table ``activity``; every second event unless given."""
    base = new_scratch_dir(spark, "sql-on-stream")
    jobs.query_stream(stream_table(spark, folder, "user_activity"), "activity", query, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def inactivity_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for every user who falls silent after a view or interaction, corrected by late events."""
    base = new_scratch_dir(spark, "silence")
    jobs.silence_alerts(spark, stream_table(spark, folder, "user_activity"), base, f"{base}/checkpoint")
    return jobs.read_silence_alerts(spark, base)


def category_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Products per day and category name in force at each product event, kept up to date from two streams."""
    base = new_scratch_dir(spark, "category-trend")
    products = stream_table(spark, folder, "catalog_products").select(F.col("category_id").alias("key"), F.col("event_ts").alias("at"))
    names = stream_table(spark, folder, "product_categories").select(F.col("category_id").alias("key"), F.col("updated_ts").alias("at"), "name")
    count_by_name(spark, products, names, catalog.UNKNOWN, base, f"{base}/checkpoint")
    return read_counts(spark, base).select("day", F.col("name").alias("category_name"), F.col("n").alias("products"))


def sensor_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of every sensor and hour, from the stream of raw lines; copies count once and late readings in their hour."""
    base = new_scratch_dir(spark, "hourly")
    keep_hourly_summary(spark, stream_table(spark, folder, "sensor_lines"), base, f"{base}/checkpoint")
    return read_hourly_summary(spark, base)


def user_sessions_stream(spark: SparkSession, folder: str, gap_seconds: float = 300) -> DataFrame:
    """Sessions of every user with their first and last event type, from a stream and corrected by late events."""
    base = new_scratch_dir(spark, "user-sessions")
    keep_sessions(spark, stream_table(spark, folder, "user_activity"), "user_id", "event_ts", "event_id", "event_type", gap_seconds,
                  f"{base}/sessions", f"{base}/checkpoint")
    return user_sessions(read_sessions(spark, f"{base}/sessions"))


def user_sessions(kept: DataFrame) -> DataFrame:
    return kept.select(F.col("key").alias("user_id"), F.col("first.at").alias("session_start"), F.col("last.at").alias("session_end"), "events",
                       F.col("first.about").alias("first_type"), F.col("last.about").alias("last_type"))


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

SENSOR_READINGS_INGEST_SQL = """
SELECT line_no, trim(p[1]) AS sensor_id, make_timestamp(TRY_CAST(trim(p[2]) AS BIGINT) * 1000000) AS event_ts,
       TRY_CAST(trim(p[3]) AS INTEGER) AS vc, ingest_ts
FROM (SELECT line_no, ingest_ts, string_split(line, ',') AS p FROM sensor_lines)
WHERE len(p) = 3 AND trim(p[1]) <> ''
  AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[2]) AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(p[3]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL"""

LOGIN_ATTEMPTS_NOT_NULL_SQL = """
SELECT attempt_id, user_id, status, event_ts FROM login_attempts WHERE status IS NOT NULL"""

LOGIN_ALERT_STREAM_SQL = """
WITH a AS (
  SELECT attempt_id, user_id, event_ts,
         coalesce(lower(trim(status)) = 'fail', false) AS is_fail,
         coalesce(lower(trim(status)) = 'success', false) AS is_success
  FROM login_attempts
), ok AS (
  SELECT f.attempt_id AS fail_id, min(s.event_ts) AS success_ts
  FROM a f JOIN a s ON s.user_id = f.user_id AND s.is_success
   AND (s.event_ts > f.event_ts OR (s.event_ts = f.event_ts AND s.attempt_id > f.attempt_id))
  GROUP BY f.attempt_id
)
SELECT a.attempt_id AS fail_id, a.user_id,
       printf('user %s failed at %s and succeeded at %s', a.user_id,
              strftime(a.event_ts, '%Y-%m-%d %H:%M:%S.%g'), strftime(ok.success_ts, '%Y-%m-%d %H:%M:%S.%g')) AS alert
FROM a JOIN ok ON ok.fail_id = a.attempt_id
WHERE a.is_fail AND ok.success_ts <= a.event_ts + INTERVAL 5 MINUTE"""

PAYMENT_ALERT_TEXT_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE amount IS NOT NULL),
n AS (
  SELECT *, lead(payment_id) OVER w AS id2, lead(event_ts) OVER w AS ts2, lead(amount) OVER w AS a2
  FROM p WINDOW w AS (PARTITION BY account_id ORDER BY event_ts, payment_id)
)
SELECT payment_id AS first_id,
       printf('ALERT account %s: %d then %d within %.3f s', account_id, payment_id, id2,
              (epoch_us(ts2) - epoch_us(event_ts)) / 1e6) AS line
FROM n WHERE amount > 5000 AND a2 > 5000 AND ts2 <= event_ts + INTERVAL 10 SECOND"""


RUNNING_WORD_COUNT_STREAM_SQL = words.RUNNING_WORD_COUNT_SQL

STREAM_TOP_VC_PER_WINDOW_SQL = sensors.SENSOR_TOP_VC_PER_WINDOW_SQL

INTERSECT_STREAMS_LIVE_SQL = """
SELECT user_id, greatest(l.ts, r.ts) AS both_seen_ts
FROM (SELECT user_id, min(ingest_ts) AS ts FROM login_attempts GROUP BY user_id) l
JOIN (SELECT user_id, min(ingest_ts) AS ts FROM user_activity GROUP BY user_id) r USING (user_id)"""

SQL_ON_LIVE_STREAM_SQL = """
SELECT event_id, user_id, event_type, event_ts FROM user_activity WHERE event_id % 2 = 0"""

INACTIVITY_ALERT_STREAM_SQL = f"""
SELECT event_id, user_id, timeout_ts, 'User ' || user_id || ' session has timed out.' AS alert
FROM ({activity.INACTIVITY_TIMEOUT_SQL})"""

CATEGORY_TREND_STREAM_SQL = f"""
SELECT CAST(event_ts AS DATE) AS day, category_name, count(*) AS products FROM ({catalog.PRODUCT_CATEGORY_LOOKUP_STREAM_SQL}) GROUP BY 1, 2"""

USER_SESSIONS_STREAM_SQL = """
WITH e AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS before FROM user_activity),
s AS (SELECT *, count(*) FILTER (before IS NULL OR event_ts >= before + INTERVAL 5 MINUTE) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS n FROM e)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       first(event_type ORDER BY event_ts, event_id) AS first_type, last(event_type ORDER BY event_ts, event_id) AS last_type
FROM s GROUP BY user_id, n"""

SENSOR_HOURLY_ROLLUP_SQL = f"""
SELECT sensor_id, date_trunc('hour', event_ts) AS hour, count(*) AS readings, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM (SELECT DISTINCT sensor_id, event_ts, vc FROM ({SENSOR_READINGS_INGEST_SQL})) GROUP BY 1, 2"""
