"""URL filters: allow and block rules found through their rarest literal word.

A rule is text with ``*`` for any run of characters, matched against an address: the host in lower
case followed by the path. Each rule is filed under that whole word of its text which is rarest among
the addresses; an address fetches the rules filed under its own words, and only those are run as
regular expressions. A rule without a whole word is tried on every address.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

#: Host-and-path rules: they hold for the host and its subdomains and for paths that start with the
#: rule's path. The longest one that fits decides.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: Patterns for addresses that no site rule decides: advertising, pharmacy and gambling spam.
PATTERNS = [("*ads-track.*/*", "block"), ("*/adserver/*", "block"), ("*doubleclick.*/*", "block"), ("*cheap-pills.*/*", "block"),
            ("*-pharmacy.*/*", "block"), ("*free-bets.*/*", "block"), ("*-casino.*/*", "block"), ("*spam-farm.*/*", "block"), ("*link-farm.*/*", "block")]


def _lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.when(url.contains("://"), _lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))).otherwise(F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)).otherwise(F.lit(""))


def rule_table(spark: SparkSession, site_rules: list[tuple[str, str]], patterns: list[tuple[str, str]]) -> DataFrame:
    """Both lists as a table of rules: ``rule, verdict, site``."""
    return spark.createDataFrame([(*x, True) for x in site_rules] + [(*x, False) for x in patterns], "rule string, verdict string, site boolean")


def _compiled(rules: DataFrame) -> DataFrame:
    """The rules with the expression to run, and the words that every address fitting the rule holds as a whole."""
    exact = F.regexp_replace("rule", r"([^\p{L}\p{N}])", r"\\$1")
    pattern = F.concat(F.lit("(?s)^"), F.replace(exact, F.lit("\\*"), F.lit(".*")), F.lit("$"))
    regex = F.when(F.col("site"), F.concat(F.lit(r"(?s)^([^/]*\.)?"), exact)).otherwise(pattern)
    # a word at the end of a rule or beside a * can be part of a longer one
    words = F.regexp_extract_all(_lower(F.col("rule")), F.lit("(?<![a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])"))
    return rules.where("rule is not null and verdict is not null").select("rule", F.coalesce("site", F.lit(False)).alias("site"), "verdict", regex.alias("regex"), words.alias("words")).distinct()


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` by the table ``rules`` (``rule, verdict, site``).

    A ``site`` rule holds for its host and all subdomains, if the path starts with the rule's. Other rules are
    patterns for the whole address, with ``*`` for any run of characters.
    ``rule`` is the longest site rule that fits (ties: the larger text) and decides the verdict.
    Without one it is null, the longest pattern that fits decides, and without that ``default``.
    A null URL and one without ``://`` have an empty host and path, which no rule fits.
    """
    url, rules = F.col(url_col), _compiled(rules)
    located = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    located = located.withColumn("host", F.coalesce("host", F.lit(""))).withColumn("path", F.coalesce("path", F.lit("")))
    address = located.select(F.concat("host", "path").alias("address")).distinct()
    own = F.array_distinct(F.split(_lower(F.col("address")), "[^a-z0-9]+"))
    words = address.select("address", F.explode(F.array_union(own, F.array(F.lit("")))).alias("word"))

    filed = rules.select("rule", "site", "verdict", F.explode_outer("words").alias("word"))
    used = words.join(filed.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = (filed.join(used, "word", "left").groupBy("rule", "site", "verdict")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), F.coalesce("word", F.lit("")).alias("word")))["word"].alias("word")))
    index = rules.join(rarest, ["rule", "site", "verdict"]).drop("words")

    fits = words.join(index, "word").where(F.regexp_like("address", F.col("regex")))
    best = F.max(F.struct("site", F.length("rule").alias("size"), "rule", "verdict"))
    decided = fits.groupBy("address").agg(best.alias("best"))
    out = located.withColumn("address", F.concat("host", "path")).join(decided, "address", "left")
    return out.select("page_id", "host", "path", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
                      F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(read_table(spark, folder, "pages"), rule_table(spark, SITE_RULES, PATTERNS))
