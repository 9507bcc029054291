"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one before it kept, and
returns a table that is written before the next stage reads it. ``folder`` holds the labels and the
benchmark. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontamination import find_leaks
from tidepool.llm.language_id import held_out, likeliest, train_language_id
from tidepool.llm.line_quality import GOOD, line_features, quality_model
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.packing import document_lengths, pack_documents
from tidepool.llm.words import where_texts
from tidepool.session import written
from tidepool.sources.tables import read_table

#: Least posterior probability of the language found.
SURE_LANGUAGE = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids``, which are written first: Spark then knows whether they are few."""
    ids = written(ids.select(F.col("doc_id").alias("_gone")).distinct(), "gone")
    return docs.join(ids, F.col("doc_id") == F.col("_gone"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are mostly made of good lines. Null texts and those without words go.

    Without any labelled document to learn from, all others stay.
    """
    field = quality_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return where_texts(docs, lambda data, bounds: field.scores(*line_features(data, bounds)) >= GOOD)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with. Null texts and those without a letter go.

    Without any labelled document to learn from, all documents stay.
    """
    trees = train_language_id(read_table(spark, folder, "documents").where(~held_out(F.col("doc_id"))))
    if not trees.languages:
        return docs

    def keep(data, bounds):
        best, score = likeliest(trees, data, bounds)
        return (best < len(trees.languages)) & (score >= SURE_LANGUAGE)

    return where_texts(docs, keep)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates, and one row of each id."""
    groups = written(near_duplicates(docs).select("doc_id", "kept"), "groups")
    again = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.first("kept").alias("kept")).where(F.col("rows") > 1)
    out = _without(docs, groups.where("not kept"))
    if again.isEmpty():
        return out
    once = out.join(again.select("doc_id"), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return _without(out, again).unionByName(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the remaining documents; those without tokens are in none."""
    return pack_documents(written(document_lengths(docs), "lengths"))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
