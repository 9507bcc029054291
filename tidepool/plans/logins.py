"""Login-attempt pattern jobs: repeated failures, recovery after failure, daily report.

A status counts after trimming spaces and lower-casing: 'fail' and 'success'; anything else
(null included) is still an attempt that breaks strict sequences. Attempts of a user are ordered
by ``(event_ts, attempt_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import login_status
from tidepool.functions.text import java_trim
from tidepool.functions.timefns import format_ntz, plus_seconds, time_bucket
from tidepool.operators.ordered import following
from tidepool.operators.patterns import DEFAULT_BUCKET_SECONDS, first_later, strict_sequence
from tidepool.sources.tables import read_table

KEYS = ["user_id"]
TIEBREAK = ["attempt_id"]
RECOVERY_SECONDS = 300
REPEAT_SECONDS = 10


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    return normalised(read_table(spark, folder, "login_attempts"))


def normalised(df: DataFrame) -> DataFrame:
    """Attempts with ``is_fail`` and ``is_success`` flags."""
    s = login_status("status")
    return (df.select("attempt_id", "user_id", "status", "event_ts")
            .withColumn("is_fail", F.coalesce(s == "fail", F.lit(False)))
            .withColumn("is_success", F.coalesce(s == "success", F.lit(False))))


def repeated_failure_matches(a: DataFrame, within_seconds: float = REPEAT_SECONDS) -> DataFrame:
    m = strict_sequence(a, KEYS, "event_ts", TIEBREAK, [F.col("is_fail"), F.col("is_fail")],
                        carry=["attempt_id"], within_seconds=within_seconds)
    return m.select("user_id", F.col("attempt_id").alias("first_id"),
                    F.col("step2.attempt_id").alias("second_id"),
                    F.col("event_ts").alias("first_ts"), F.col("step2.event_ts").alias("second_ts"))


def repeated_login_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Two directly consecutive failures of one user within 10 s."""
    return repeated_failure_matches(attempts(spark, folder))


def recovery_matches(a: DataFrame, within_seconds: float = RECOVERY_SECONDS) -> DataFrame:
    """Each failure with the user's first later success, if that comes within the limit."""
    rec = F.struct(F.col("attempt_id").alias("id"), F.col("event_ts").alias("ts"))
    f = first_later(a, KEYS, "event_ts", TIEBREAK, F.col("is_success"), rec, "_ok")
    return f.where(F.col("is_fail") & F.col("_ok").isNotNull()
                   & (F.col("_ok.ts") <= plus_seconds("event_ts", within_seconds))).select(
        "user_id", F.col("attempt_id").alias("fail_id"), F.col("_ok.id").alias("success_id"),
        F.col("event_ts").alias("fail_ts"), F.col("_ok.ts").alias("success_ts"))


def failure_then_success(spark: SparkSession, folder: str) -> DataFrame:
    """Each failed login paired with the user's first later success within 5 minutes."""
    return recovery_matches(attempts(spark, folder))


def failures_then_success(spark: SparkSession, folder: str) -> DataFrame:
    """Two directly consecutive failures, then the first later success, all within 5 minutes."""
    a = attempts(spark, folder)
    rec = F.struct(F.col("attempt_id").alias("id"), F.col("event_ts").alias("ts"))
    # The first success after f2 is the first success after f1, since f2 is a failure.
    a = first_later(a, KEYS, "event_ts", TIEBREAK, F.col("is_success"), rec, "_ok")
    m = strict_sequence(a, KEYS, "event_ts", TIEBREAK, [F.col("is_fail"), F.col("is_fail")],
                        carry=["attempt_id"])
    return m.where(F.col("_ok").isNotNull()
                   & (F.col("_ok.ts") <= plus_seconds("event_ts", RECOVERY_SECONDS))).select(
        "user_id", F.col("attempt_id").alias("fail1_id"),
        F.col("step2.attempt_id").alias("fail2_id"), F.col("_ok.id").alias("success_id"),
        F.col("event_ts").alias("fail1_ts"), F.col("_ok.ts").alias("success_ts"))


def with_outcomes(a: DataFrame) -> DataFrame:
    """Attempts with two flags for failures: ``repeated`` at once by another one, ``recovered`` by a success in time."""
    a = first_later(a, KEYS, "event_ts", TIEBREAK, F.col("is_success"), F.struct(F.col("event_ts").alias("ts")), "_ok")
    a = following(a, KEYS, ["event_ts", *TIEBREAK], time_bucket("event_ts", DEFAULT_BUCKET_SECONDS), F.struct("event_ts", "is_fail"), prefix="_next")
    repeated = F.col("is_fail") & F.col("_next1.is_fail") & (F.col("_next1.event_ts") <= plus_seconds("event_ts", REPEAT_SECONDS))
    recovered = F.col("is_fail") & (F.col("_ok.ts") <= plus_seconds("event_ts", RECOVERY_SECONDS))
    return a.select("*", F.coalesce(repeated, F.lit(False)).alias("repeated"), F.coalesce(recovered, F.lit(False)).alias("recovered")).drop("_ok", "_next1")


def login_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: attempts, failures, successes, recovered failures and users failing repeatedly."""
    return with_outcomes(attempts(spark, folder)).groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("is_fail").alias("failures"), F.count_if("is_success").alias("successes"),
        F.count_if("recovered").alias("recovered"), F.countDistinct(F.when(F.col("repeated"), F.col("user_id"))).alias("repeat_users"))


def login_lines(a: DataFrame) -> DataFrame:
    """Each attempt as a raw ``user,status`` line; without a status the user alone."""
    return a.select("attempt_id", F.concat_ws(",", "user_id", "status").alias("line"))


def parse_login_lines(lines: DataFrame) -> DataFrame:
    """User and status of every line, read without ever failing.

    Empty fields at the end don't count and further fields are ignored. A line with fewer than two
    fields is a failed login of user 'unknown'.
    """
    parts = F.split(F.regexp_replace("line", r",+\z", ""), ",", -1)
    readable = F.size(parts) > 1
    return lines.select(
        "attempt_id", F.when(readable, java_trim(F.get(parts, 0))).otherwise("unknown").alias("user"),
        F.when(readable, java_trim(F.get(parts, 1))).otherwise("fail").alias("status"),
        readable.alias("readable"))


def login_lines_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """All login attempts, read back from their raw lines."""
    return parse_login_lines(login_lines(attempts(spark, folder)))


def alert_text(matches: DataFrame) -> DataFrame:
    """Alert lines for failure-then-success matches, with the time of the failure."""
    text = F.format_string("user %s failed at %s and succeeded at %s", F.col("user_id"),
                           format_ntz("fail_ts", millis=True), format_ntz("success_ts", millis=True))
    return matches.select("fail_id", "user_id", text.alias("alert"), F.col("fail_ts").alias("first_ts"))


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

_ATTEMPTS = """a AS (
  SELECT attempt_id, user_id, event_ts,
         coalesce(lower(trim(status)) = 'fail', false) AS is_fail,
         coalesce(lower(trim(status)) = 'success', false) AS is_success
  FROM login_attempts
)"""

_NEXT = """n AS (
  SELECT *, lead(attempt_id) OVER w AS id2, lead(event_ts) OVER w AS ts2, lead(is_fail) OVER w AS fail2
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, attempt_id)
)"""

_FIRST_OK = """ok AS (
  SELECT f.attempt_id AS fail_id, arg_min(s.attempt_id, (s.event_ts, s.attempt_id)) AS success_id,
         min(s.event_ts) AS success_ts
  FROM a f JOIN a s ON s.user_id = f.user_id AND s.is_success
   AND (s.event_ts > f.event_ts OR (s.event_ts = f.event_ts AND s.attempt_id > f.attempt_id))
  GROUP BY f.attempt_id
)"""

REPEATED_LOGIN_FAILURES_SQL = f"""WITH {_ATTEMPTS}, {_NEXT}
SELECT user_id, attempt_id AS first_id, id2 AS second_id, event_ts AS first_ts, ts2 AS second_ts
FROM n WHERE is_fail AND fail2 AND ts2 <= event_ts + INTERVAL 10 SECOND"""

FAILURE_THEN_SUCCESS_SQL = f"""WITH {_ATTEMPTS}, {_FIRST_OK}
SELECT a.user_id, a.attempt_id AS fail_id, ok.success_id, a.event_ts AS fail_ts, ok.success_ts
FROM a JOIN ok ON ok.fail_id = a.attempt_id
WHERE a.is_fail AND ok.success_ts <= a.event_ts + INTERVAL 5 MINUTE"""

FAILURES_THEN_SUCCESS_SQL = f"""WITH {_ATTEMPTS}, {_NEXT}, {_FIRST_OK}
SELECT n.user_id, n.attempt_id AS fail1_id, n.id2 AS fail2_id, ok.success_id,
       n.event_ts AS fail1_ts, ok.success_ts
FROM n JOIN ok ON ok.fail_id = n.attempt_id
WHERE n.is_fail AND n.fail2 AND ok.success_ts <= n.event_ts + INTERVAL 5 MINUTE"""

LOGIN_DAILY_REPORT_SQL = f"""WITH {_ATTEMPTS}, {_NEXT}, {_FIRST_OK},
c AS (SELECT CAST(event_ts AS DATE) AS day, count(*) AS attempts,
             count(*) FILTER (WHERE is_fail) AS failures,
             count(*) FILTER (WHERE is_success) AS successes FROM a GROUP BY 1),
r AS (SELECT CAST(a.event_ts AS DATE) AS day, count(*) AS recovered
      FROM a JOIN ok ON ok.fail_id = a.attempt_id
      WHERE a.is_fail AND ok.success_ts <= a.event_ts + INTERVAL 5 MINUTE GROUP BY 1),
u AS (SELECT CAST(event_ts AS DATE) AS day, count(DISTINCT user_id) AS repeat_users
      FROM n WHERE is_fail AND fail2 AND ts2 <= event_ts + INTERVAL 10 SECOND GROUP BY 1)
SELECT c.day, attempts, failures, successes, coalesce(recovered, 0) AS recovered,
       coalesce(repeat_users, 0) AS repeat_users
FROM c LEFT JOIN r USING (day) LEFT JOIN u USING (day)"""
