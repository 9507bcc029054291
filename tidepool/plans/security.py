"""What security staff ask about a user, from logins and activity together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefns import plus_seconds, time_bucket
from tidepool.operators.ordered import following
from tidepool.operators.patterns import DEFAULT_BUCKET_SECONDS
from tidepool.plans import activity, logins

WITHDRAWAL_SECONDS, SUBMIT_SECONDS = 300, 3


def user_security_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per user of either table: failed, repeated and recovered logins, quick withdrawals and too fast exam submits.

    Each table is ordered once; its findings are counted before the two meet.
    """
    failed = logins.with_outcomes(logins.attempts(spark, folder)).groupBy("user_id").agg(
        F.count_if("is_fail").alias("failures"), F.count_if("repeated").alias("repeated_failures"), F.count_if("recovered").alias("recoveries"))
    events = following(activity.activity(spark, folder), activity.KEYS, ["event_ts", *activity.TIEBREAK],
                       time_bucket("event_ts", DEFAULT_BUCKET_SECONDS), F.struct("event_ts", "event_type"), prefix="_next")

    def pairs(first: str, second: str, within_seconds: int):
        in_time = F.col("_next1.event_ts") <= plus_seconds("event_ts", within_seconds)
        return F.count_if((F.col("event_type") == first) & (F.col("_next1.event_type") == second) & in_time)

    quick = events.groupBy("user_id").agg(pairs("login", "withdraw", WITHDRAWAL_SECONDS).alias("quick_withdrawals"),
                                          pairs("start", "submit", SUBMIT_SECONDS).alias("fast_submits"))
    return failed.join(quick, "user_id", "full").fillna(0)


# ---- the same result stated in SQL (DuckDB dialect); the tests compare the job with it ----

USER_SECURITY_REPORT_SQL = """
WITH a AS (
  SELECT user_id, event_ts, attempt_id, coalesce(lower(trim(status, ' ')) = 'fail', false) AS bad, coalesce(lower(trim(status, ' ')) = 'success', false) AS good
  FROM login_attempts
), n AS (
  SELECT *, lead(bad) OVER w AS next_bad, lead(event_ts) OVER w AS next_ts,
         min(CASE WHEN good THEN event_ts END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS good_ts
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, attempt_id)
), l AS (
  SELECT user_id, count(*) FILTER (bad) AS failures, count(*) FILTER (bad AND next_bad AND next_ts <= event_ts + INTERVAL 10 SECOND) AS repeated_failures,
         count(*) FILTER (bad AND good_ts <= event_ts + INTERVAL 5 MINUTE) AS recoveries
  FROM n GROUP BY user_id
), e AS (
  SELECT user_id, event_type AS t, event_ts, lead(event_type) OVER w AS t2, lead(event_ts) OVER w AS ts2
  FROM user_activity WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), q AS (
  SELECT user_id, count(*) FILTER (t = 'login' AND t2 = 'withdraw' AND ts2 <= event_ts + INTERVAL 5 MINUTE) AS quick_withdrawals,
         count(*) FILTER (t = 'start' AND t2 = 'submit' AND ts2 <= event_ts + INTERVAL 3 SECOND) AS fast_submits
  FROM e GROUP BY user_id
)
SELECT user_id, coalesce(failures, 0) AS failures, coalesce(repeated_failures, 0) AS repeated_failures, coalesce(recoveries, 0) AS recoveries,
       coalesce(quick_withdrawals, 0) AS quick_withdrawals, coalesce(fast_submits, 0) AS fast_submits
FROM l FULL JOIN q USING (user_id)"""
