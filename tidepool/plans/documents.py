"""Jobs over repeated full polls of a document collection (``doc_id, poll_ts, body``).

Every poll re-emits each current document; documents appear, change or vanish between polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import jsonfns as J
from tidepool.operators.json_fields import count_fields
from tidepool.session import new_scratch_dir
from tidepool.sinks.keyed import merge_keyed, read_keyed
from tidepool.sources.tables import read_table


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_snapshots")


def document_poll_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Each document once, as first seen: its first poll time and body at that poll."""
    first = F.min(F.struct("poll_ts", "body"))
    return (snapshots(spark, folder).groupBy("doc_id").agg(first.alias("f"))
            .select("doc_id", F.col("f.poll_ts").alias("first_poll_ts"), F.col("f.body").alias("body")))


def last_poll(s: DataFrame) -> DataFrame:
    """Documents present at the newest poll, with their bodies."""
    p = s.agg(F.max("poll_ts").alias("_p"))
    return s.join(F.broadcast(p), s["poll_ts"] == p["_p"], "left_semi")


def copy_snapshot(spark: SparkSession, s: DataFrame, target_root: str) -> list[int]:
    """Insert the newest poll's documents into the target collection, keyed by doc_id.

    The target is a keyed table, so running the copy again replaces rows instead of adding copies.
    """
    return merge_keyed(spark, target_root, last_poll(s).select("doc_id", "poll_ts", "body"),
                       ["doc_id"], ["poll_ts"])


def document_snapshot_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the collection as of the last poll into a fresh target and read the target."""
    root = new_scratch_dir(spark, "doc-copy")
    copy_snapshot(spark, snapshots(spark, folder), root)
    return read_keyed(spark, root).select("doc_id", "body")


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive polls (nothing for unchanged documents).

    Polls are numbered once (a small table: one row per poll); each snapshot row is then matched
    with the same document at the previous poll by a full outer join on (doc_id, poll number).
    """
    s = snapshots(spark, folder)
    polls = s.select("poll_ts").distinct()
    polls = polls.select("poll_ts", F.row_number().over(Window.orderBy("poll_ts")).alias("k"))
    cur = s.join(polls, "poll_ts").select("doc_id", "k", F.col("body").alias("body"))
    prev = cur.select("doc_id", (F.col("k") + 1).alias("k"), F.col("body").alias("prev_body"))
    last_k = polls.agg(F.max("k").alias("_last"))
    j = (cur.join(prev, ["doc_id", "k"], "full")
         .crossJoin(F.broadcast(last_k)).where(F.col("k") <= F.col("_last")))
    change = (F.when(F.col("prev_body").isNull(), "insert")
              .when(F.col("body").isNull(), "delete")
              .when(F.col("body") != F.col("prev_body"), "update"))
    out = j.withColumn("change", change).where(F.col("change").isNotNull())
    return out.join(polls, "k").select("doc_id", "poll_ts", "change", "body")


def latest_bodies(s: DataFrame) -> DataFrame:
    """Each document's body at its newest poll, vanished documents included."""
    return s.groupBy("doc_id").agg(F.max_by("body", "poll_ts").alias("body"))


def document_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the collection, at any depth, with its types and the number of documents that have it."""
    return count_fields(latest_bodies(snapshots(spark, folder)), "body")


def document_tags(spark: SparkSession, folder: str, tag: str = "ka") -> DataFrame:
    """Per document at its newest poll: title, sorted distinct tags, count, owner name, tag test."""
    cur = latest_bodies(snapshots(spark, folder))
    v = J.parse("body")
    tags = F.array_sort(F.array_distinct(J.strings_of_array(v, "tags")))
    owner = J.object_field(v, "owner")
    return cur.select(
        "doc_id", J.str_field(v, "title").alias("title"), tags.alias("tags"),
        F.size(tags).cast("int").alias("n_tags"),
        J.str_field(owner, "name").alias("owner_name"),
        F.array_contains(tags, F.lit(tag)).alias("has_tag"))


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

DOCUMENT_POLL_DEDUPE_SQL = """
SELECT doc_id, min(poll_ts) AS first_poll_ts, arg_min(body, poll_ts) AS body
FROM doc_snapshots GROUP BY doc_id"""

DOCUMENT_SNAPSHOT_COPY_SQL = """
SELECT doc_id, body FROM doc_snapshots WHERE poll_ts = (SELECT max(poll_ts) FROM doc_snapshots)"""

DOCUMENT_CHANGES_SQL = """
WITH p AS (SELECT poll_ts, row_number() OVER (ORDER BY poll_ts) AS k FROM (SELECT DISTINCT poll_ts FROM doc_snapshots)),
c AS (SELECT s.doc_id, p.k, s.body FROM doc_snapshots s JOIN p USING (poll_ts)),
j AS (SELECT coalesce(c.doc_id, q.doc_id) AS doc_id, coalesce(c.k, q.k + 1) AS k,
             c.body, q.body AS prev_body
      FROM c FULL OUTER JOIN c q ON q.doc_id = c.doc_id AND q.k + 1 = c.k)
SELECT j.doc_id, p.poll_ts,
       CASE WHEN prev_body IS NULL THEN 'insert' WHEN body IS NULL THEN 'delete' ELSE 'update' END AS change,
       body
FROM j JOIN p USING (k)
WHERE prev_body IS NULL OR body IS NULL OR body <> prev_body"""

DOCUMENT_TAGS_SQL = """
WITH cur AS (SELECT doc_id, CAST(arg_max(body, poll_ts) AS JSON) AS v FROM doc_snapshots GROUP BY doc_id),
t AS (
  SELECT doc_id, v,
         CASE WHEN json_type(v, 'tags') = 'ARRAY'
              THEN list_sort(list_distinct(list_filter(
                     list_transform(json_extract(v, '$.tags[*]'),
                                    lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END),
                     lambda x: x IS NOT NULL)))
              ELSE []::VARCHAR[] END AS tags
  FROM cur)
SELECT doc_id,
       CASE WHEN json_type(v, 'title') = 'VARCHAR' THEN v->>'title' END AS title,
       tags, CAST(len(tags) AS INTEGER) AS n_tags,
       CASE WHEN json_type(v, 'owner') = 'OBJECT' AND json_type(v, '$.owner.name') = 'VARCHAR'
            THEN v->'owner'->>'name' END AS owner_name,
       list_contains(tags, 'ka') AS has_tag
FROM t"""

DOCUMENT_FIELD_REPORT_SQL = """
WITH RECURSIVE t AS (
  SELECT doc_id, 0 AS depth, '' AS path, CAST(arg_max(body, poll_ts) AS JSON) AS v FROM doc_snapshots GROUP BY doc_id
  UNION ALL
  SELECT doc_id, depth + 1, path || e.name, e.v FROM (
    SELECT doc_id, depth, path, unnest(CASE json_type(v)
      WHEN 'OBJECT' THEN list_transform(json_keys(v), lambda k: {
        'name': CASE WHEN depth = 0 THEN k ELSE '.' || k END, 'v': json_extract(v, '$."' || k || '"')})
      WHEN 'ARRAY' THEN list_transform(json_extract(v, '$[*]'), lambda x: {'name': '[]', 'v': x}) END) AS e
    FROM t))
SELECT path, CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type, count(DISTINCT doc_id) AS documents
FROM t WHERE depth > 0 GROUP BY 1, 2"""
