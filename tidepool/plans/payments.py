"""Jobs over card payments: deduplication, aggregates, running results, ordering and export.

Redelivered payments repeat a ``payment_id`` with identical content; every job counts a payment
once. Money is summed as ``decimal(38, 10)`` so totals do not depend on the order in which
partial sums meet, then returned as ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefns import plus_seconds, seconds_between, time_bucket
from tidepool.operators.ordered import Running, following, running
from tidepool.operators.rows import any_n, numbered
from tidepool.session import new_scratch_dir
from tidepool.sinks.files import write_delimited
from tidepool.sources.files import read_delimited
from tidepool.sources.tables import read_table

EVENT_ORDER = ["event_ts", "payment_id"]
EVENT_BUCKET_SECONDS = 3600
HIGH_VALUE = 5000.0
PAIR_WITHIN_SECONDS = 10
COLUMNS = ["payment_id", "account_id", "amount", "currency", "event_ts", "ingest_ts"]


def exact_money(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(38,10)")


def dedupe_payments(df: DataFrame) -> DataFrame:
    """Keep each payment_id once; redeliveries are exact copies, so any copy will do."""
    return df.dropDuplicates(["payment_id"])


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_payments(read_table(spark, folder, "payments"))


def payments_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment once with all its columns."""
    return payments(spark, folder).select(*COLUMNS)


def total_spend(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct payments, those with an amount, and the sum of amounts."""
    return payments(spark, folder).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("amount").alias("with_amount"),
        F.sum(exact_money("amount")).cast("double").alias("total"))


def spend_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per (account_id, currency) as stored: payments, total, smallest and largest amount."""
    return payments(spark, folder).groupBy("account_id", "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(exact_money("amount")).cast("double").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


def largest_payment_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """The payment holding each account's largest and smallest amount (ties: smallest id)."""
    p = _with_amount(spark, folder)
    row = F.struct("payment_id", "amount", "event_ts")
    # max/min over a struct whose leading fields encode the order; both are partial aggregates.
    hi = F.max(F.struct(F.col("amount"), (-F.col("payment_id")).alias("neg_id"), row.alias("r")))
    lo = F.min(F.struct(F.col("amount"), F.col("payment_id").alias("id"), row.alias("r")))
    per = p.groupBy("account_id").agg(hi.alias("hi"), lo.alias("lo"))
    both = per.select("account_id", F.inline(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("hi.r").alias("r")),
        F.struct(F.lit("min").alias("kind"), F.col("lo.r").alias("r")))))
    return both.select("account_id", "kind", "r.payment_id", "r.amount", "r.event_ts")


def _with_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated payments with an amount. Copies are identical, so the null test can run
    before deduplication, where it reaches the Parquet scan."""
    return dedupe_payments(read_table(spark, folder, "payments")
                           .where(F.col("amount").isNotNull()))


def _event_bucket(bucket_seconds: int = EVENT_BUCKET_SECONDS) -> Column:
    return time_bucket("event_ts", bucket_seconds)


def running_spend(spark: SparkSession, folder: str,
                  bucket_seconds: int = EVENT_BUCKET_SECONDS) -> DataFrame:
    """Cumulative spend per account at each payment in event order (refunds reduce it)."""
    out = running(_with_amount(spark, folder), ["account_id"], EVENT_ORDER,
                  _event_bucket(bucket_seconds),
                  [Running("total", "sum", exact_money("amount"))])
    return out.select("payment_id", "account_id", "event_ts", "amount",
                      F.col("total").cast("double").alias("total"))


def running_avg_spend(spark: SparkSession, folder: str,
                      bucket_seconds: int = EVENT_BUCKET_SECONDS) -> DataFrame:
    """Running count and mean amount per account at each payment in event order."""
    out = running(_with_amount(spark, folder), ["account_id"], EVENT_ORDER,
                  _event_bucket(bucket_seconds),
                  [Running("n", "count", F.lit(1)), Running("_s", "sum", exact_money("amount"))])
    return out.select("payment_id", "account_id", "n",
                      (F.col("_s").cast("double") / F.col("n")).alias("avg_amount"))


def running_min_payment(spark: SparkSession, folder: str,
                        bucket_seconds: int = EVENT_BUCKET_SECONDS) -> DataFrame:
    """At each payment, the account's cheapest payment so far; the earliest wins ties."""
    cheapest = F.struct("amount", "event_ts", "payment_id")
    out = running(_with_amount(spark, folder), ["account_id"], EVENT_ORDER,
                  _event_bucket(bucket_seconds),
                  [Running("_m", "min", cheapest)])
    return out.select("payment_id", "account_id", F.col("_m.payment_id").alias("min_payment_id"),
                      F.col("_m.amount").alias("min_amount"))


def high_value_pair_matches(p: DataFrame, threshold: float = HIGH_VALUE,
                            within_seconds: float = PAIR_WITHIN_SECONDS,
                            bucket_seconds: int = EVENT_BUCKET_SECONDS) -> DataFrame:
    """Directly consecutive payments of one account, both above ``threshold``, within the limit.

    ``p`` holds deduplicated payments with an amount. The next payment of each account comes from
    the skew-proof look-ahead, so a hot account does not land in one task.
    """
    rec = F.struct("payment_id", "event_ts", "amount")
    nxt = following(p, ["account_id"], EVENT_ORDER, _event_bucket(bucket_seconds), rec, k=1)
    b = F.col("next1")
    return nxt.where(
        (F.col("amount") > threshold) & b.isNotNull() & (b["amount"] > threshold)
        & (b["event_ts"] <= plus_seconds("event_ts", within_seconds))
    ).select("account_id", F.col("payment_id").alias("first_id"),
             b["payment_id"].alias("second_id"), F.col("event_ts").alias("first_ts"),
             b["event_ts"].alias("second_ts"), F.col("amount").alias("first_amount"),
             b["amount"].alias("second_amount"))


def high_value_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Two directly consecutive payments of one account above 5,000 within 10 s."""
    return high_value_pair_matches(_with_amount(spark, folder))


def alert_lines(matches: DataFrame) -> DataFrame:
    """Format high-value pairs as alert text lines, with the time of the first payment."""
    gap = seconds_between("first_ts", "second_ts").cast("double")
    line = F.format_string("ALERT account %s: %d then %d within %.3f s",
                           F.col("account_id"), F.col("first_id"), F.col("second_id"), gap)
    return matches.select("first_id", line.alias("line"), "first_ts")


def payments_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct payments ranked 1.. by amount descending (nulls last), then payment_id."""
    out = numbered(payments(spark, folder).select("payment_id", "account_id", "amount"),
                   [F.col("amount").desc_nulls_last(), F.col("payment_id").asc()], "rank")
    return out.select("rank", "payment_id", "account_id", "amount")


def payments_sample_n(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Any ``n`` payment rows, for a quick look."""
    return any_n(read_table(spark, folder, "payments").select(*COLUMNS), n)


EXPORT_SCHEMA = ("payment_id bigint, currency string, amount double, amount_cents bigint, "
                 "fee double, event_date string")


def export_rows(p: DataFrame) -> DataFrame:
    """Distinct payments in export form: normalised currency, amount, cents, fee, date text."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    return p.select(
        "payment_id",
        F.upper(F.trim("currency")).alias("currency"),
        amount.alias("amount"),
        F.round(amount * 100, 0).cast("long").alias("amount_cents"),
        F.least(amount * 0.02, F.lit(25.0)).alias("fee"),
        F.to_date("event_ts").cast("string").alias("event_date"))


def export_payments_csv(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Overwrite ``out_dir`` with '|'-separated lines of the export rows, no header."""
    write_delimited(export_rows(payments(spark, folder)), out_dir, sep="|")


def payments_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export to a fresh folder in the shared scratch area and read it back."""
    out = new_scratch_dir(spark, "payments-export")
    export_payments_csv(spark, folder, out)
    return read_delimited(spark, out, EXPORT_SCHEMA, sep="|")


# ---- the same results stated in SQL (DuckDB dialect); the tests compare the jobs with them ----

_DISTINCT_PAYMENTS = "p AS (SELECT DISTINCT * FROM payments)"

PAYMENTS_DEDUPLICATED_SQL = f"""WITH {_DISTINCT_PAYMENTS}
SELECT payment_id, account_id, amount, currency, event_ts, ingest_ts FROM p"""

TOTAL_SPEND_SQL = f"""WITH {_DISTINCT_PAYMENTS}
SELECT count(*) AS payments, count(amount) AS with_amount,
       CAST(sum(CAST(amount AS DECIMAL(38, 10))) AS DOUBLE) AS total FROM p"""

SPEND_PER_ACCOUNT_SQL = f"""WITH {_DISTINCT_PAYMENTS}
SELECT account_id, currency, count(*) AS payments,
       CAST(sum(CAST(amount AS DECIMAL(38, 10))) AS DOUBLE) AS total,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM p GROUP BY account_id, currency"""

LARGEST_PAYMENT_PER_ACCOUNT_SQL = f"""WITH {_DISTINCT_PAYMENTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, payment_id) AS hi,
            row_number() OVER (PARTITION BY account_id ORDER BY amount ASC, payment_id) AS lo
  FROM p WHERE amount IS NOT NULL
)
SELECT account_id, 'max' AS kind, payment_id, amount, event_ts FROM ranked WHERE hi = 1
UNION ALL
SELECT account_id, 'min' AS kind, payment_id, amount, event_ts FROM ranked WHERE lo = 1"""

_RUNNING_W = """WINDOW w AS (PARTITION BY account_id ORDER BY event_ts, payment_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RUNNING_SPEND_SQL = f"""WITH {_DISTINCT_PAYMENTS}
SELECT payment_id, account_id, event_ts, amount,
       CAST(sum(CAST(amount AS DECIMAL(38, 10))) OVER w AS DOUBLE) AS total
FROM p WHERE amount IS NOT NULL {_RUNNING_W}"""

RUNNING_AVG_SPEND_SQL = f"""WITH {_DISTINCT_PAYMENTS}
SELECT payment_id, account_id, count(*) OVER w AS n,
       CAST(sum(CAST(amount AS DECIMAL(38, 10))) OVER w AS DOUBLE) / count(*) OVER w AS avg_amount
FROM p WHERE amount IS NOT NULL {_RUNNING_W}"""

RUNNING_MIN_PAYMENT_SQL = f"""WITH {_DISTINCT_PAYMENTS}
SELECT payment_id, account_id, m.payment_id AS min_payment_id, m.amount AS min_amount
FROM (SELECT payment_id, account_id,
             min({{'amount': amount, 'event_ts': event_ts, 'payment_id': payment_id}}) OVER w AS m
      FROM p WHERE amount IS NOT NULL {_RUNNING_W})"""

HIGH_VALUE_PAIRS_SQL = f"""WITH {_DISTINCT_PAYMENTS},
n AS (
  SELECT *, lead(payment_id) OVER w AS id2, lead(event_ts) OVER w AS ts2, lead(amount) OVER w AS a2
  FROM p WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY event_ts, payment_id)
)
SELECT account_id, payment_id AS first_id, id2 AS second_id, event_ts AS first_ts,
       ts2 AS second_ts, amount AS first_amount, a2 AS second_amount
FROM n WHERE amount > 5000 AND a2 > 5000 AND ts2 <= event_ts + INTERVAL 10 SECOND"""

PAYMENTS_SORTED_SQL = f"""WITH {_DISTINCT_PAYMENTS}
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, payment_id) AS rank,
       payment_id, account_id, amount FROM p"""

PAYMENTS_CSV_EXPORT_SQL = f"""WITH {_DISTINCT_PAYMENTS}
SELECT payment_id, upper(trim(currency)) AS currency, coalesce(amount, 0.0) AS amount,
       CAST(round(coalesce(amount, 0.0) * 100) AS BIGINT) AS amount_cents,
       least(coalesce(amount, 0.0) * 0.02, 25.0) AS fee, strftime(event_ts, '%Y-%m-%d') AS event_date
FROM p"""
