"""Jobs over message topics: typed JSON decoding, filtering, re-encoding, relays and copies.

The recorded ``topic_messages`` table stands in for the topics; the same functions take Kafka
streams through :mod:`tidepool.sources.topics`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.functions import jsonfns as J
from tidepool.functions.timefns import format_ntz
from tidepool.session import new_scratch_dir, written
from tidepool.sinks.files import write_json_lines
from tidepool.sinks.parts import add_batch, read_values
from tidepool.sources.tables import read_table, stream_table
from tidepool.sources.topics import MESSAGE_COLUMNS, MESSAGE_ID, distinct_messages
from tidepool.streaming.runner import run_available

ACTIONS_TOPIC = "user-actions"
PROFILES_TOPIC = "profiles"
#: Offsets whose messages are stored together.
OFFSET_RANGE = 1_000_000


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def actions(msgs: DataFrame) -> DataFrame:
    """Valid user-action messages, typed: partition, msg_offset, user_id, action, ts.

    Valid means a JSON object with an integer user_id, a string action and a string timestamp of
    the form yyyy-MM-ddTHH:mm:ss.SSS; extra fields are ignored and anything else is skipped.
    """
    parsed = msgs.where(F.col("topic") == ACTIONS_TOPIC).withColumn("v", J.parse("value"))
    v = F.col("v")
    fields = parsed.select(*MESSAGE_ID,
                           J.int_field(v, "user_id").alias("user_id"),
                           J.str_field(v, "action").alias("action"),
                           J.str_field(v, "timestamp").alias("time"))
    # The filter comes after the grouping of copies: before it, Spark would parse a value again for every condition.
    typed = distinct_messages(fields.withColumn("ts", J.iso_millis_timestamp("time")))
    return typed.where(F.col("user_id").isNotNull() & F.col("action").isNotNull()
                       & F.col("ts").isNotNull()).select("partition", "msg_offset", "user_id", "action", "ts")


def clicks(msgs: DataFrame) -> DataFrame:
    return actions(msgs).where(F.col("action") == "click")


def write_click_json(rows: DataFrame, out_dir: str) -> None:
    """JSON lines with keys user_id, action, timestamp (the original text layout)."""
    write_json_lines(rows.select(
        "user_id", "action",
        format_ntz("ts", sep="T", millis=True).alias("timestamp")), out_dir)


def click_actions_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Click messages, typed; also written as JSON lines to a fresh scratch folder."""
    rows = written(clicks(messages(spark, folder)), "clicks")
    write_click_json(rows, new_scratch_dir(spark, "click-actions"))
    return rows


def profiles(msgs: DataFrame) -> DataFrame:
    """Profile messages with typed id, name and ts (each null when absent or mistyped)."""
    m = distinct_messages(msgs.where((F.col("topic") == PROFILES_TOPIC)
                                     & F.col("value").isNotNull()))
    v = J.parse("value")
    return m.select("partition", "msg_offset", "value",
                    J.int_field(v, "id").alias("id"), J.str_field(v, "name").alias("name"),
                    J.sql_seconds_timestamp(J.str_field(v, "ts")).alias("ts"))


def profile_json_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile JSON as typed columns and back as canonical JSON (id, name, ts; nulls kept)."""
    p = profiles(messages(spark, folder))
    out = F.to_json(F.struct("id", "name",
                             format_ntz("ts").alias("ts")),
                    {"ignoreNullFields": "false"})
    return p.select("partition", "msg_offset", "id", "name", "ts", out.alias("json_out"))


def read_messages(msgs: DataFrame) -> DataFrame:
    """The messages of both topics, each value parsed once: ``topic, partition, msg_offset, publish_ts`` and its fields.

    ``user_id`` is set if the value can be used; else ``invalid`` holds its text. Copies are kept, null values mark
    deletions and are left out.
    """
    parsed = msgs.where(F.col("topic").isin(ACTIONS_TOPIC, PROFILES_TOPIC) & F.col("value").isNotNull()).withColumn("v", J.parse("value"))
    of_action, v = F.col("topic") == ACTIONS_TOPIC, F.col("v")
    fields = parsed.select(*MESSAGE_ID, "publish_ts", "value",
                           F.when(of_action, J.int_field(v, "user_id")).otherwise(J.int_field(v, "id")).alias("id"),
                           F.when(of_action, J.str_field(v, "action")).otherwise(J.str_field(v, "name")).alias("text"),
                           F.when(of_action, J.str_field(v, "timestamp")).alias("time"))
    fields = fields.withColumn("ts", J.iso_millis_timestamp("time"))
    valid = F.col("id").isNotNull() & F.col("text").isNotNull() & (~of_action | F.col("ts").isNotNull())
    return fields.select(*MESSAGE_ID, "publish_ts", F.when(valid, F.col("id")).alias("user_id"), "text", "ts", F.when(~valid, F.col("value")).alias("invalid"))


def invalid_messages(read: DataFrame) -> DataFrame:
    """Messages of both topics whose value can't be used, each once: ``topic, partition, msg_offset, value``."""
    return distinct_messages(read.where("invalid is not null")).select(*MESSAGE_ID, F.col("invalid").alias("value"))


def click_report(read: DataFrame) -> DataFrame:
    """Clicks of each user with the first and last time, and the name in the user's latest profile."""
    sent = read.where((F.col("topic") == PROFILES_TOPIC) & F.col("user_id").isNotNull())
    names = sent.groupBy("user_id").agg(F.max_by("text", F.struct("publish_ts", "partition", "msg_offset")).alias("name"))
    clicked = read.where((F.col("topic") == ACTIONS_TOPIC) & F.col("user_id").isNotNull() & (F.col("text") == "click"))
    clicked = distinct_messages(clicked.select(*MESSAGE_ID, "user_id", "ts"))
    times = clicked.groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_click"), F.max("ts").alias("last_click"))
    return times.join(names, "user_id", "left").select("user_id", "name", "clicks", "first_click", "last_click")


def profile_click_report(spark: SparkSession, folder: str) -> DataFrame:
    """The click report, also written as JSON lines to a fresh folder with the invalid messages beside it."""
    base, read = new_scratch_dir(spark, "click-report"), written(read_messages(messages(spark, folder)), "messages")
    invalid_messages(read).write.parquet(f"{base}/quarantine")
    report = written(click_report(read), "clicks")
    write_json_lines(report.withColumn("first_click", format_ntz("first_click", sep="T", millis=True)).withColumn("last_click", format_ntz("last_click", sep="T", millis=True)), f"{base}/report")
    return report


def purchase_funnel(acts: DataFrame) -> DataFrame:
    """Users by the day of their first view: how many viewed, clicked after a view and purchased after such a click.

    ``acts`` holds ``user_id, action, ts``. Each step needs only one time for each user, so no history is gathered.
    """
    at = lambda action: F.when(F.col("action") == action, F.col("ts"))
    users = acts.groupBy("user_id").agg(F.min(at("view")).alias("first_view"), F.max(at("purchase")).alias("last_purchase")).where("first_view is not null")
    clicked = acts.where("action = 'click'").join(users, "user_id").where("ts > first_view").groupBy("user_id").agg(F.min("ts").alias("first_click"))
    bought = F.when(F.col("last_purchase") > F.col("first_click"), 1)
    return (users.join(clicked, "user_id", "left").groupBy(F.col("first_view").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("viewers"), F.count("first_click").alias("clickers"), F.count(bought).alias("buyers")))


def purchase_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel of all action messages, which are parsed once."""
    return purchase_funnel(written(actions(messages(spark, folder)).select("user_id", "action", "ts"), "actions"))


def relay_records(msgs: DataFrame, min_id: int = 100) -> DataFrame:
    """Profiles with integer id above ``min_id`` and a string name, re-encoded as {id, name}."""
    p = profiles(msgs).where(F.col("id").isNotNull() & F.col("name").isNotNull()
                             & (F.col("id") > min_id))
    return p.select("partition", "msg_offset", "id", "name",
                    F.to_json(F.struct("id", "name")).alias("value"))


def deliver_once(stream: DataFrame, records: Callable[[DataFrame], DataFrame], ids: list[str], sink_dir: str, checkpoint_dir: str):
    """Write the ``records`` of a message stream to a folder, each once, however late it is delivered again.

    The target is divided by offset range. A micro-batch is compared with what the target holds for the
    ranges that it touches, so no identifiers are kept in state. ``ids`` identify a record and include
    ``msg_offset``.
    """
    spark = stream.sparkSession
    schema = StructType([*(stream.schema[c] for c in ids), StructField("offsets", LongType()), StructField("batch", LongType())])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = records(batch).withColumn("offsets", F.floor(F.col("msg_offset") / OFFSET_RANGE))
        ranges = [r.offsets for r in new.select("offsets").distinct().collect()]
        there = read_values(spark, sink_dir, schema, "offsets", ranges, batch_id).select(*ids)
        add_batch(new.join(there, ids, "left_anti"), sink_dir, "offsets", batch_id)

    return run_available(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))


def relay_profiles_stream(stream: DataFrame, sink_dir: str, checkpoint_dir: str):
    """Streaming relay: the kept profile records (partition, msg_offset, key, value), each written once."""
    def records(batch: DataFrame) -> DataFrame:
        return relay_records(batch).select("partition", "msg_offset", F.col("id").cast("string").alias("key"), "value")

    return deliver_once(stream, records, ["partition", "msg_offset"], sink_dir, checkpoint_dir)


def profile_topic_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Run the relay over the recorded topic as a stream and decode what reached the target."""
    base = new_scratch_dir(spark, "profile-relay")
    relay_profiles_stream(stream_table(spark, folder, "topic_messages"), f"{base}/out",
                          f"{base}/checkpoint")
    got = spark.read.schema("partition int, msg_offset long, key string, value string").parquet(f"{base}/out")
    v = J.parse("value")
    return got.select("partition", "msg_offset", J.int_field(v, "id").alias("id"),
                      J.str_field(v, "name").alias("name"), "value")


def copy_messages_stream(stream: DataFrame, sink_dir: str, checkpoint_dir: str):
    """Copy every message exactly once."""
    return deliver_once(stream.select(*MESSAGE_COLUMNS), distinct_messages, MESSAGE_ID, sink_dir, checkpoint_dir)


def exactly_once_topic_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the recorded topics as a stream into a fresh target and read the target back."""
    base = new_scratch_dir(spark, "topic-copy")
    source = stream_table(spark, folder, "topic_messages").select(*MESSAGE_COLUMNS)
    copy_messages_stream(source, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(source.schema).parquet(f"{base}/out").select(*MESSAGE_COLUMNS)


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

_DISTINCT = "m AS (SELECT DISTINCT * FROM topic_messages)"

_ACTIONS_SQL = f"""WITH {_DISTINCT},
j AS (SELECT partition, msg_offset, CAST(value AS JSON) AS v FROM m
      WHERE topic = 'user-actions' AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT')
SELECT partition, msg_offset, CAST(v->>'user_id' AS BIGINT) AS user_id, v->>'action' AS action,
       strptime(v->>'timestamp', '%Y-%m-%dT%H:%M:%S.%g') AS ts
FROM j
WHERE json_type(v, 'user_id') IN ('BIGINT', 'UBIGINT') AND json_type(v, 'action') = 'VARCHAR'
  AND json_type(v, 'timestamp') = 'VARCHAR'
  AND regexp_full_match(v->>'timestamp', '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}')"""

CLICK_ACTIONS_TO_JSON_SQL = f"SELECT * FROM ({_ACTIONS_SQL}) WHERE action = 'click'"

PROFILE_TOPIC_RELAY_SQL = f"""WITH {_DISTINCT},
j AS (SELECT partition, msg_offset, CAST(value AS JSON) AS v FROM m
      WHERE topic = 'profiles' AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT')
SELECT partition, msg_offset, CAST(v->>'id' AS BIGINT) AS id, v->>'name' AS name,
       CAST(json_object('id', CAST(v->>'id' AS BIGINT), 'name', v->>'name') AS VARCHAR) AS value
FROM j
WHERE json_type(v, 'id') IN ('BIGINT', 'UBIGINT') AND json_type(v, 'name') = 'VARCHAR'
  AND CAST(v->>'id' AS BIGINT) > 100"""

EXACTLY_ONCE_TOPIC_COPY_SQL = f"""WITH {_DISTINCT}
SELECT topic, partition, msg_offset, msg_key, value, publish_ts FROM m"""

PROFILE_JSON_COLUMNS_SQL = f"""WITH {_DISTINCT},
j AS (SELECT partition, msg_offset,
             CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
                  THEN CAST(value AS JSON) END AS v
      FROM m WHERE topic = 'profiles' AND value IS NOT NULL),
t AS (SELECT partition, msg_offset,
             CASE WHEN json_type(v, 'id') IN ('BIGINT', 'UBIGINT') THEN CAST(v->>'id' AS BIGINT) END AS id,
             CASE WHEN json_type(v, 'name') = 'VARCHAR' THEN v->>'name' END AS name,
             CASE WHEN json_type(v, 'ts') = 'VARCHAR'
                   AND regexp_full_match(v->>'ts', '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                  THEN try_strptime(v->>'ts', '%Y-%m-%d %H:%M:%S') END AS ts
      FROM j)
SELECT partition, msg_offset, id, name, ts,
       CAST(json_object('id', id, 'name', name, 'ts', strftime(ts, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) AS json_out
FROM t"""


PROFILE_CLICK_REPORT_SQL = f"""
WITH c AS ({CLICK_ACTIONS_TO_JSON_SQL}), p AS ({PROFILE_JSON_COLUMNS_SQL}),
t AS (SELECT DISTINCT partition, msg_offset, publish_ts FROM topic_messages WHERE topic = 'profiles'),
named AS (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY publish_ts DESC, partition DESC, msg_offset DESC) AS r
          FROM p JOIN t USING (partition, msg_offset) WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT user_id, any_value(named.name) AS name, count(*) AS clicks, min(ts) AS first_click, max(ts) AS last_click
FROM c LEFT JOIN named ON named.id = c.user_id AND named.r = 1 GROUP BY user_id"""

PURCHASE_FUNNEL_REPORT_SQL = f"""
WITH a AS ({_ACTIONS_SQL}), v AS (SELECT user_id, min(ts) AS seen FROM a WHERE action = 'view' GROUP BY user_id),
c AS (SELECT a.user_id, min(ts) AS clicked FROM a JOIN v USING (user_id) WHERE action = 'click' AND ts > seen GROUP BY a.user_id),
b AS (SELECT DISTINCT a.user_id FROM a JOIN c USING (user_id) WHERE action = 'purchase' AND ts > clicked)
SELECT CAST(seen AS DATE) AS day, count(*) AS viewers, count(c.user_id) AS clickers, count(b.user_id) AS buyers
FROM v LEFT JOIN c ON c.user_id = v.user_id LEFT JOIN b ON b.user_id = v.user_id GROUP BY 1"""
