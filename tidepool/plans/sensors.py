"""Jobs over raw sensor lines (``line_no, ingest_ts, line`` with ``sensor_id,ts,vc`` text).

Each public function takes ``(spark, folder)``, reads the ``sensor_lines`` table of that folder and
returns the job's result. Readings are valid when the trimmed comma fields are exactly a non-empty
id and two base-10 integers (see :func:`tidepool.functions.parsing.sensor_fields`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import sensor_fields, valid_readings
from tidepool.functions.text import split_drop_trailing
from tidepool.functions.timefns import (format_ntz, plus_seconds, seconds_between, seconds_to_ntz,
                                        time_bucket)
from tidepool.operators.ordered import Running, following, running
from tidepool.operators.rows import index_within_partition
from tidepool.operators.windows import (count_trigger, gap_sessions, ranked_report, top_n,
                                        with_window)
from tidepool.sources.tables import read_table

# Width of the arrival-time buckets that split a hot sensor (or the one global arrival order)
# across tasks in the ordered jobs. A finer width gives more, smaller tasks.
ARRIVAL_BUCKET_SECONDS = 600
EVENT_BUCKET_SECONDS = 3600
# Sessions that touch a bucket's ends are put in order once more. Most sensors send a few readings an hour, so
# with short buckets these would be nearly all sessions.
SESSION_BUCKET_SECONDS = 86_400

ARRIVAL = ["ingest_ts", "line_no"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_lines")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings: ``line_no, sensor_id, event_ts, vc, ingest_ts``."""
    return valid_readings(_lines(spark, folder))


# ---- parsing ------------------------------------------------------------------------------


def sensor_lines_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Three-field lines as a typed table; unparseable fields become null instead of failing."""
    p = _lines(spark, folder).select("line_no", sensor_fields("line").alias("p"))
    return p.where(F.col("p.n_fields") == 3).select(
        "line_no",
        F.when(F.col("p.sensor_id") != "", F.col("p.sensor_id")).alias("sensor_id"),
        seconds_to_ntz("p.ts").alias("ts"),
        F.col("p.vc").alias("vc"))


def sensor_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each line split on commas, untrimmed, trailing empty pieces removed."""
    fields = split_drop_trailing("line", ",")
    return _lines(spark, folder).select(
        "line_no", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields"))


def sensor_parse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Untrimmed parse that fails the whole job on the first bad line, naming its line_no."""
    p = _lines(spark, folder).select("line_no", sensor_fields("line", trim=False).alias("p"))
    # A filter is never pruned away, so the check runs even when the caller only counts rows.
    checked = F.when(~F.col("p.valid"), F.raise_error(
        F.concat(F.lit("malformed sensor line at line_no "), F.col("line_no").cast("string")))
    ).otherwise(F.lit(True))
    return p.where(checked).select(
        "line_no",
        F.col("p.sensor_id").alias("sensor_id"),
        seconds_to_ntz("p.ts").alias("event_ts"),
        F.col("p.vc").alias("vc"))


def write_parsed_strict(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the strict parse to ``out_dir``; a bad line fails the job and nothing is committed."""
    sensor_parse_strict(spark, folder).write.mode("errorifexists").parquet(out_dir)


def sensor_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The lines the readings table sets aside: line_no and the raw text."""
    p = _lines(spark, folder).select("line_no", "line", sensor_fields("line").alias("p"))
    return p.where(~F.col("p.valid")).select("line_no", F.col("line").alias("text"))


def sensor_vc_total(spark: SparkSession, folder: str) -> DataFrame:
    """One endless window per sensor: readings and the sum of vc over the whole input."""
    return (readings(spark, folder).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("vc_sum")))


def sensor_time_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch seconds of each valid reading as a timestamp, text, hour and arrival lag."""
    r = readings(spark, folder)
    lag = seconds_between("event_ts", "ingest_ts")
    return r.select(
        "line_no", "event_ts",
        format_ntz("event_ts").alias("event_text"),
        F.hour("event_ts").cast("int").alias("event_hour"),
        F.floor(lag).cast("long").alias("lag_seconds"))


def sensor_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (sensor_id, event_ts, vc), with the smallest line_no carrying it."""
    return (readings(spark, folder).groupBy("sensor_id", "event_ts", "vc")
            .agg(F.min("line_no").alias("first_line_no")))


def sensor_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest vc and the number of valid readings per sensor."""
    return (readings(spark, folder).groupBy("sensor_id")
            .agg(F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
                 F.count(F.lit(1)).alias("readings")))


def index_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines numbered from 0 within each partition of the scan (no shuffle)."""
    return index_within_partition(_lines(spark, folder).select("line_no", "line"))


# ---- running results in arrival order -----------------------------------------------------


def sensor_running_avg(spark: SparkSession, folder: str,
                       bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """Per sensor, in arrival order: readings so far and their mean vc."""
    r = readings(spark, folder)
    out = running(r, ["sensor_id"], ARRIVAL, time_bucket("ingest_ts", bucket_seconds),
                  [Running("readings", "count", F.lit(1)),
                   Running("_vc_sum", "sum", F.col("vc").cast("long"))])
    return out.select("line_no", "sensor_id", "readings",
                      (F.col("_vc_sum") / F.col("readings")).alias("avg_vc"))


def sensor_count_trigger(spark: SparkSession, folder: str, every: int = 10,
                         bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """Each sensor's cumulative vc sum at its 10th, 20th, ... reading in arrival order."""
    r = readings(spark, folder)
    out = count_trigger(r, ["sensor_id"], ARRIVAL, time_bucket("ingest_ts", bucket_seconds),
                        every, F.col("vc").cast("long"), n_col="n", sum_col="vc_sum")
    return out.select("sensor_id", "n", "vc_sum")


# ---- event-time windows ------------------------------------------------------------------


def sensor_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings per 10 s tumbling event-time window over all sensors."""
    w = with_window(readings(spark, folder), "event_ts", 10)
    return w.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


def sensor_sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in event-time windows of 10 s sliding every 5 s."""
    w = with_window(readings(spark, folder), "event_ts", 10, 5)
    return (w.groupBy("sensor_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt")))


def sensor_window_min_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s window: lowest vc and event time of the last-arrived reading."""
    w = with_window(readings(spark, folder), "event_ts", 10)
    return (w.groupBy("sensor_id", "window_start", "window_end")
            .agg(F.min("vc").alias("min_vc"),
                 F.max_by("event_ts", F.struct(*ARRIVAL)).alias("last_event_ts")))


def sensor_window_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 30 s window sliding every 10 s: vc values joined by ',' in arrival order.

    The readings of all windows that start in one minute are grouped together, so that few of them are shuffled and
    sorted more than once; the windows are cut out of that group afterwards.
    """
    near = with_window(readings(spark, folder), "event_ts", 60 + 20, 60, start="minute")
    groups = (near.groupBy("sensor_id", "minute")
              .agg(F.array_sort(F.collect_list(F.struct(*ARRIVAL, "vc", "event_ts"))).alias("arrived")))
    # Three windows of the minute start in the 30 s up to each of these times, so they hold it.
    held = F.explode(F.array(plus_seconds("minute", 20), plus_seconds("minute", 50)))
    w = with_window(groups.withColumn("held", held), "held", 30, 10)
    inside = lambda x: (x["event_ts"] >= F.col("window_start")) & (x["event_ts"] < F.col("window_end"))
    vals = F.transform(F.filter("arrived", inside), lambda x: x["vc"].cast("string"))
    return (w.where(F.exists("arrived", inside))
            .select("sensor_id", "window_start", "window_end", F.array_join(vals, ",").alias("vc_list")))


def sensor_window_sorted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s window: all vc ascending, the median and the spread."""
    w = with_window(readings(spark, folder), "event_ts", 10)
    return (w.groupBy("sensor_id", "window_start")
            .agg(F.sort_array(F.collect_list("vc")).alias("values"),
                 F.median("vc").cast("double").alias("median"),
                 (F.max("vc") - F.min("vc")).cast("int").alias("spread")))


def sensor_session_sum(spark: SparkSession, folder: str, gap_seconds: float = 3,
                       bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Event-time sessions per sensor split at gaps of 3 s or more: readings and vc sum."""
    r = readings(spark, folder)
    return gap_sessions(r, ["sensor_id"], "event_ts", ["line_no"], gap_seconds,
                        [F.count(F.lit(1)).alias("readings"),
                         F.sum(F.col("vc").cast("long")).alias("vc_sum")],
                        bucket_seconds=bucket_seconds).select(
        "sensor_id", "session_start", "session_end", "readings", "vc_sum")


def sensor_ingest_sessions(spark: SparkSession, folder: str, gap_seconds: float = 10,
                           bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Processing-time sessions per sensor (arrival stamps, 10 s gap): readings per session."""
    r = readings(spark, folder)
    return gap_sessions(r, ["sensor_id"], "ingest_ts", ["line_no"], gap_seconds,
                        [F.count(F.lit(1)).alias("cnt")],
                        bucket_seconds=bucket_seconds).select(
        "sensor_id", "session_start", "session_end", "cnt")


def sensor_health_report(spark: SparkSession, folder: str, delay_seconds: float = 3) -> DataFrame:
    """Per sensor: readings, re-sent copies, late arrivals, active period and longest silence.

    A reading is late if it is more than ``delay_seconds`` older than the newest one, of any sensor, that arrived
    before it. Copies and equal times are folded first, so that only distinct times are put in order.
    """
    seen = running(readings(spark, folder), [], ARRIVAL, time_bucket("ingest_ts", ARRIVAL_BUCKET_SECONDS), [Running("_newest", "max", F.col("event_ts"))], inclusive=False)
    late = F.count_if(F.col("event_ts") < plus_seconds("_newest", -delay_seconds))
    distinct = seen.groupBy("sensor_id", "event_ts", "vc").agg(F.count(F.lit(1)).alias("n"), late.alias("late"))
    times = distinct.groupBy("sensor_id", "event_ts").agg(F.sum("n").alias("readings"), F.sum(F.col("n") - 1).alias("resent"), F.sum("late").alias("late"))
    times = following(times, ["sensor_id"], ["event_ts"], time_bucket("event_ts", EVENT_BUCKET_SECONDS), F.struct("event_ts"), prefix="_next")
    gap = F.max(seconds_between("event_ts", "_next1.event_ts")).cast("long")
    return times.groupBy("sensor_id").agg(
        F.sum("readings").alias("readings"), F.sum("resent").alias("resent"), F.sum("late").alias("late"), F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"), F.coalesce(gap, F.lit(0).cast("long")).alias("longest_gap_s"))


# ---- top values per sliding window with a bounded-disorder watermark -----------------------


WINDOW_DELAY_SECONDS = 3


def on_time_window_counts(r: DataFrame, size_seconds: int = 10, slide_seconds: int = 5,
                          delay_seconds: float = WINDOW_DELAY_SECONDS,
                          bucket_seconds: int = ARRIVAL_BUCKET_SECONDS,
                          seen_before: datetime | None = None) -> DataFrame:
    """Count readings per (window, vc), dropping readings late for a window.

    ``seen_before`` is the largest event time of readings that arrived before all of ``r``.

    The watermark seen by a reading is the largest event time among readings that arrived before
    it, minus ``delay``; a window whose end is at or before it is closed for that reading. The
    running maximum over the global arrival order is bucketed by arrival time, so no single task
    sees all rows.
    """
    marked = running(r, [], ARRIVAL, time_bucket("ingest_ts", bucket_seconds),
                     [Running("_max_seen", "max", F.col("event_ts"))], inclusive=False)
    if seen_before is not None:
        marked = marked.withColumn("_max_seen", F.greatest("_max_seen", F.lit(seen_before.isoformat()).cast("timestamp_ntz")))
    w = with_window(marked, "event_ts", size_seconds, slide_seconds)
    open_for_row = (F.col("_max_seen").isNull()
                    | (F.col("window_end") > plus_seconds("_max_seen", -delay_seconds)))
    return (w.where(open_for_row)
            .groupBy("window_start", "window_end", "vc").agg(F.count(F.lit(1)).alias("cnt")))


def top_vc(counts: DataFrame, n: int = 2) -> DataFrame:
    return top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("vc")], n)


def sensor_top_vc_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The two most frequent vc values per 10 s window sliding every 5 s, 3 s disorder allowed."""
    ranked = top_vc(on_time_window_counts(readings(spark, folder)))
    return ranked.select("window_end", "rank", "vc", "cnt")


def sensor_top_vc_report(spark: SparkSession, folder: str) -> DataFrame:
    """One text report per window with its top two vc values and their counts."""
    ranked = top_vc(on_time_window_counts(readings(spark, folder)))
    item = lambda x: F.format_string("Top%d vc=%d count=%d", x["rank"], x["vc"], x["cnt"])
    return ranked_report(ranked, ["window_start", "window_end"], "rank", item).select(
        "window_start", "window_end", "report")


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

# Valid readings of sensor_lines, as a CTE named ``readings``.
READINGS_CTE_SQL = """
readings AS (
  SELECT line_no, ingest_ts, sensor_id,
         make_timestamp(TRY_CAST(ts_t AS BIGINT) * 1000000) AS event_ts,
         TRY_CAST(vc_t AS INTEGER) AS vc
  FROM (SELECT line_no, ingest_ts, trim(p[1]) AS sensor_id, trim(p[2]) AS ts_t, trim(p[3]) AS vc_t
        FROM (SELECT line_no, ingest_ts, string_split(line, ',') AS p FROM sensor_lines)
        WHERE len(p) = 3)
  WHERE sensor_id <> ''
    AND regexp_full_match(ts_t, '[+-]?[0-9]+') AND TRY_CAST(ts_t AS BIGINT) IS NOT NULL
    AND regexp_full_match(vc_t, '[+-]?[0-9]+') AND TRY_CAST(vc_t AS INTEGER) IS NOT NULL
)"""

SENSOR_MIN_MAX_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT sensor_id, min(vc) AS min_vc, max(vc) AS max_vc, count(*) AS readings
FROM readings GROUP BY sensor_id"""

SENSOR_DISTINCT_READINGS_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT sensor_id, event_ts, vc, min(line_no) AS first_line_no FROM readings GROUP BY ALL"""

SENSOR_LINES_LENIENT_SQL = """
SELECT line_no, NULLIF(trim(p[1]), '') AS sensor_id,
       CASE WHEN regexp_full_match(trim(p[2]), '[+-]?[0-9]+')
            THEN make_timestamp(TRY_CAST(trim(p[2]) AS BIGINT) * 1000000) END AS ts,
       CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[3]) AS INTEGER) END AS vc
FROM (SELECT line_no, string_split(line, ',') AS p FROM sensor_lines) WHERE len(p) = 3"""

SENSOR_LINE_FIELDS_SQL = """
SELECT line_no, f AS fields, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT line_no,
             CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM sensor_lines)"""

SENSOR_TIME_CONVERT_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT line_no, event_ts, strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_text,
       CAST(hour(event_ts) AS INTEGER) AS event_hour,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM readings"""

SENSOR_RUNNING_AVG_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT line_no, sensor_id,
       count(*) OVER w AS readings, sum(vc) OVER w / count(*) OVER w AS avg_vc
FROM readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SENSOR_COUNT_TRIGGER_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT sensor_id, n, vc_sum FROM (
  SELECT sensor_id, count(*) OVER w AS n, sum(vc) OVER w AS vc_sum FROM readings
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE n % 10 = 0"""

_TUMBLE_10 = "make_timestamp((epoch_us(event_ts) // 10000000) * 10000000)"

SENSOR_TUMBLING_COUNT_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT {_TUMBLE_10} AS window_start, {_TUMBLE_10} + INTERVAL 10 SECOND AS window_end,
       count(*) AS cnt
FROM readings GROUP BY ALL"""

# Readings expanded to each covering window of 10 s sliding every 5 s.
_SLIDING_CTE = f"""WITH {READINGS_CTE_SQL},
slid AS (
  SELECT r.*, make_timestamp((epoch_us(event_ts) // 5000000 - k) * 5000000) AS window_start
  FROM readings r, (VALUES (0), (1)) AS t(k)
)"""

SENSOR_SLIDING_COUNT_SQL = f"""{_SLIDING_CTE}
SELECT sensor_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS cnt
FROM slid GROUP BY ALL"""

SENSOR_WINDOW_MIN_LATEST_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT sensor_id, {_TUMBLE_10} AS window_start, {_TUMBLE_10} + INTERVAL 10 SECOND AS window_end,
       min(vc) AS min_vc, arg_max(event_ts, (ingest_ts, line_no)) AS last_event_ts
FROM readings GROUP BY ALL"""

SENSOR_WINDOW_CONCAT_SQL = f"""WITH {READINGS_CTE_SQL},
slid AS (
  SELECT r.*, make_timestamp((epoch_us(event_ts) // 10000000 - k) * 10000000) AS window_start
  FROM readings r, (VALUES (0), (1), (2)) AS t(k)
)
SELECT sensor_id, window_start, window_start + INTERVAL 30 SECOND AS window_end,
       string_agg(CAST(vc AS VARCHAR), ',' ORDER BY ingest_ts, line_no) AS vc_list
FROM slid GROUP BY sensor_id, window_start"""

SENSOR_WINDOW_SORTED_VALUES_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT sensor_id, {_TUMBLE_10} AS window_start, list_sort(list(vc)) AS "values",
       CAST(median(vc) AS DOUBLE) AS median, max(vc) - min(vc) AS spread
FROM readings GROUP BY ALL"""


def _gap_sessions_sql(ts: str, gap_seconds: int, aggs: str) -> str:
    return f"""WITH {READINGS_CTE_SQL},
marked AS (
  SELECT *, CASE WHEN lag({ts}) OVER w IS NULL
                   OR {ts} >= lag({ts}) OVER w + INTERVAL {gap_seconds} SECOND THEN 1 ELSE 0 END AS new_s
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY {ts}, line_no)
), numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY sensor_id ORDER BY {ts}, line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked
)
SELECT sensor_id, min({ts}) AS session_start, max({ts}) + INTERVAL {gap_seconds} SECOND AS session_end,
       {aggs}
FROM numbered GROUP BY sensor_id, sid"""


SENSOR_SESSION_SUM_SQL = _gap_sessions_sql("event_ts", 3, "count(*) AS readings, sum(vc) AS vc_sum")
SENSOR_INGEST_SESSIONS_SQL = _gap_sessions_sql("ingest_ts", 10, "count(*) AS cnt")

_TOP_VC_CTE = f"""{_SLIDING_CTE},
seen AS (
  SELECT line_no, max(event_ts) OVER (ORDER BY ingest_ts, line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings
), counted AS (
  SELECT s.window_start, s.window_start + INTERVAL 10 SECOND AS window_end, s.vc, count(*) AS cnt
  FROM slid s JOIN seen USING (line_no)
  WHERE seen.m IS NULL OR s.window_start + INTERVAL 10 SECOND > seen.m - INTERVAL 3 SECOND
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, vc) AS INTEGER) AS rank
  FROM counted
)"""

SENSOR_TOP_VC_PER_WINDOW_SQL = f"""{_TOP_VC_CTE}
SELECT window_end, rank, vc, cnt FROM ranked WHERE rank <= 2"""

SENSOR_TOP_VC_REPORT_SQL = f"""{_TOP_VC_CTE}
SELECT window_start, window_end,
       string_agg(printf('Top%d vc=%d count=%d', rank, vc, cnt), '; ' ORDER BY rank) AS report
FROM ranked WHERE rank <= 2 GROUP BY window_start, window_end"""

SENSOR_QUARANTINE_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT line_no, line AS text FROM sensor_lines WHERE line_no NOT IN (SELECT line_no FROM readings)"""

SENSOR_VC_TOTAL_SQL = f"""WITH {READINGS_CTE_SQL}
SELECT sensor_id, count(*) AS readings, sum(vc) AS vc_sum FROM readings GROUP BY sensor_id"""


SENSOR_HEALTH_REPORT_SQL = """
WITH r AS (
  SELECT *, max(event_ts) OVER (ORDER BY ingest_ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
         row_number() OVER (PARTITION BY sensor_id, event_ts, vc ORDER BY ingest_ts, line_no) AS copy,
         lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS next_ts
  FROM (SELECT line_no, ingest_ts, trim(p[1]) AS sensor_id, make_timestamp(TRY_CAST(trim(p[2]) AS BIGINT) * 1000000) AS event_ts, TRY_CAST(trim(p[3]) AS INTEGER) AS vc
        FROM (SELECT line_no, ingest_ts, string_split(line, ',') AS p FROM sensor_lines)
        WHERE len(p) = 3 AND trim(p[1]) <> '' AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[2]) AS BIGINT) IS NOT NULL
          AND regexp_full_match(trim(p[3]), '[+-]?[0-9]+') AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL)
)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (copy > 1) AS resent, count(*) FILTER (event_ts < newest - INTERVAL 3 SECOND) AS late,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, coalesce(max((epoch_us(next_ts) - epoch_us(event_ts)) // 1000000), 0) AS longest_gap_s
FROM r GROUP BY sensor_id"""
