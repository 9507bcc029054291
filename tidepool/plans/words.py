"""Text-line jobs: tokens, counts (total, running, windowed, top per window), normalisation, search.

A token is a maximal run of characters other than space and tab; case, punctuation and accents
are kept and tokens compare by code points (Spark compares strings as UTF-8 bytes, which orders
them by code point).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import java_trim, trim_spaces_tabs, ws_tokens
from tidepool.functions.timefns import time_bucket
from tidepool.functions.udfs import rows_of_each
from tidepool.operators.ordered import Running, running
from tidepool.operators.windows import top_n, with_window
from tidepool.session import new_scratch_dir
from tidepool.sources.tables import read_table

ARRIVAL_BUCKET_SECONDS = 600


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def token_rows(df: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id, ingest_ts, position, token``."""
    return df.select("line_id", "ingest_ts",
                     F.posexplode(ws_tokens("line")).alias("position", "token"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each line with its 0-based position."""
    t = token_rows(lines(spark, folder))
    return t.select("line_id", F.col("position").cast("int").alias("position"), "token")


def words_with_one(text: str) -> Iterator[tuple[str, int]]:
    """The tokens of a line, each with the number 1."""
    return ((word, 1) for word in re.findall("[^ \t]+", text or ""))


def custom_rows_per_line(spark: SparkSession, folder: str, fn: Callable[[str], Iterable[tuple[str, int]]] = words_with_one) -> DataFrame:
    """The pairs of a word and a number that the caller's function returns for each line, in order."""
    return rows_of_each(lines(spark, folder).select("line_id", "line"), "line", fn, "word string, n long").drop("line")


def word_counts(df: DataFrame) -> DataFrame:
    """Token frequencies (map-side partial counts, then one shuffle on the token)."""
    return (token_rows(df).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def write_word_count(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Count every token of the lines and write the result folder (Parquet)."""
    word_counts(lines(spark, folder)).write.mode("overwrite").parquet(out_dir)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies over all lines, written to a fresh scratch folder and read back."""
    out = new_scratch_dir(spark, "word-count")
    write_word_count(spark, folder, out)
    return spark.read.parquet(out)


def running_word_count(spark: SparkSession, folder: str,
                       bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """Per occurrence in (ingest_ts, line_id, position) order: how often its word was seen so far.

    Frequent words are hot keys; the running count is split by arrival-time buckets.
    """
    t = token_rows(lines(spark, folder)).withColumnRenamed("token", "word")
    out = running(t, ["word"], ["ingest_ts", "line_id", "position"],
                  time_bucket("ingest_ts", bucket_seconds), [Running("cnt", "count", F.lit(1))])
    return out.select("line_id", F.col("position").cast("int").alias("position"), "word", "cnt")


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5 s tumbling window of arrival time: count of each word."""
    t = with_window(token_rows(lines(spark, folder)), "ingest_ts", 5)
    return (t.groupBy("window_start", "window_end", F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def top_words_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent words per one-minute window of arrival time (ties by word)."""
    t = with_window(token_rows(lines(spark, folder)), "ingest_ts", 60)
    counts = (t.groupBy("window_start", F.col("token").alias("word"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_n(counts, ["window_start"], [F.desc("cnt"), F.asc("word")], 3)
    return ranked.select("window_start", "rank", "word", "cnt")


def line_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased lines of 5+ characters, each space-separated token once per line."""
    norm = trim_spaces_tabs(F.upper("line"))
    toks = F.array_distinct(F.filter(F.split(norm, " ", -1), lambda x: x != ""))
    kept = lines(spark, folder).where(F.length(norm) >= 5)
    return kept.select("line_id", F.explode(toks).alias("token"))


def text_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased line stripped of characters at or below U+0020 at both ends, and its length."""
    norm = java_trim(F.upper("line"))
    return lines(spark, folder).select("line_id", norm.alias("norm"),
                                       F.length(norm).cast("int").alias("n_chars"))


def text_match(spark: SparkSession, folder: str, needle: str = "ka") -> DataFrame:
    """Lines containing ``needle`` exactly or ignoring case."""
    exact = F.contains(F.col("line"), F.lit(needle))
    # lower-casing can depend on a letter's place in its word, so an exact match is counted in
    folded = exact | F.contains(F.lower("line"), F.lower(F.lit(needle)))
    return (lines(spark, folder).where(exact | folded)
            .select("line_id", exact.alias("exact"), folded.alias("folded")))


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

_TOKENS = """t AS (
  SELECT line_id, ingest_ts, CAST(pos - 1 AS INTEGER) AS position, tok AS token
  FROM (SELECT line_id, ingest_ts, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \\t]+') AS arr
        FROM word_lines),
       unnest(arr) WITH ORDINALITY AS u(tok, pos)
  WHERE tok <> ''
)"""

TOKENIZE_LINES_SQL = f"WITH {_TOKENS} SELECT line_id, position, token FROM t"


CUSTOM_ROWS_PER_LINE_SQL = f"WITH {_TOKENS} SELECT line_id, position, token AS word, CAST(1 AS BIGINT) AS n FROM t"

WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT token AS word, count(*) AS cnt FROM t GROUP BY 1"

RUNNING_WORD_COUNT_SQL = f"""WITH {_TOKENS}
SELECT line_id, position, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY ingest_ts, line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM t"""

WINDOWED_WORD_COUNT_SQL = f"""WITH {_TOKENS}
SELECT make_timestamp((epoch_us(ingest_ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(ingest_ts) // 5000000) * 5000000 + 5000000) AS window_end,
       token AS word, count(*) AS cnt
FROM t GROUP BY ALL"""

TOP_WORDS_PER_MINUTE_SQL = f"""WITH {_TOKENS},
c AS (SELECT make_timestamp((epoch_us(ingest_ts) // 60000000) * 60000000) AS window_start,
             token AS word, count(*) AS cnt FROM t GROUP BY ALL)
SELECT window_start, rank, word, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS INTEGER) AS rank
  FROM c) WHERE rank <= 3"""

# DuckDB upper-cases 'ß' to 'ẞ' where Java's full case mapping gives 'SS'; the oracle spells it out.
_UPPER = "upper(replace(line, 'ß', 'ss'))"

LINE_DISTINCT_TOKENS_SQL = f"""
SELECT DISTINCT line_id, tok AS token
FROM (SELECT line_id, trim({_UPPER}, ' ' || chr(9)) AS norm FROM word_lines),
     unnest(string_split(norm, ' ')) AS u(tok)
WHERE length(norm) >= 5 AND tok <> ''"""

TEXT_MATCH_SQL = """
SELECT line_id, contains(line, 'ka') AS exact, contains(lower(line), 'ka') AS folded
FROM word_lines WHERE contains(line, 'ka') OR contains(lower(line), 'ka')"""
