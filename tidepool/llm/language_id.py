"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts, from three bytes down to none. A byte that a context has
seen costs by its share there; one that it has not seen costs an escape and is predicted by the next
shorter context. The language that gives a text the shortest code wins. Counts are frozen after
learning, so the cost of every (context, byte) pair is computed once, into one table for all languages,
and a text is scored by looking its bytes up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.words import text_chunks
from tidepool.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_DOCS = 400
#: Times a three-byte context must occur in the sample to have costs of its own.
LEAST_CONTEXT = 8

#: Bytes as the model reads them: A-Z as a-z, other ASCII as a space.
_READ = np.arange(256, dtype=np.uint8)
_READ[:128] = 0x20
_READ[97:123] = np.arange(97, 123)
_READ[65:91] = np.arange(97, 123)


def _history(symbols: np.ndarray, bounds: np.ndarray, back: int, fill: int) -> np.ndarray:
    """The symbol ``back`` places earlier in the same text; before its start stands ``fill``."""
    out = np.full(len(symbols), fill, dtype=np.int64)
    out[back:] = symbols[:len(symbols) - back]
    starts = bounds[:-1]
    for i in range(back):
        at = starts + i
        out[at[at < len(out)]] = fill
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang")
        for row, data, bounds in text_chunks(batch.column("text")):
            read = _READ[data]
            gram = read.astype(np.int64)
            for back in (1, 2, 3):
                gram |= _history(read, bounds, back, 0x20) << (8 * back)
            for i in range(len(bounds) - 1):
                grams, n = np.unique(gram[bounds[i]:bounds[i + 1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([langs[row + i].as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(n, pa.int64())],
                                                 names=["lang", "gram", "n"])


@dataclass
class ContextTrees:
    """Costs in nats of every byte after every context, for all languages."""

    languages: list[str]
    symbols: np.ndarray   # byte -> symbol; 0 for bytes never learned
    space: int
    size: int             # number of symbols
    nodes: np.ndarray     # three symbols -> the longest context that is known
    costs: np.ndarray     # (context * size + symbol, language)


def learn_languages(counts: list[tuple[str, int, int]]) -> ContextTrees:
    """Freeze counts of ``(language, four bytes, n)``, the last byte being the one predicted. Without any no language is known."""
    if not counts:
        return ContextTrees([], np.zeros(256, dtype=np.int64), 0, 1, np.zeros(1, dtype=np.int64), np.zeros((1, 0), dtype=np.float32))
    languages = sorted({x[0] for x in counts})
    number = {x: i for i, x in enumerate(languages)}
    lang = np.array([number[x[0]] for x in counts], dtype=np.int64)
    gram = np.array([x[1] for x in counts], dtype=np.int64)
    n = np.array([x[2] for x in counts], dtype=np.float64)
    columns = [(gram >> (8 * back)) & 255 for back in range(4)]
    known = np.unique(np.concatenate([*columns, [0x20]]))
    symbols = np.zeros(256, dtype=np.int64)
    symbols[known] = np.arange(1, len(known) + 1)
    size, total = len(known) + 1, len(languages)
    last, *before = (symbols[c] for c in columns)

    costs = np.full((1, size, total), np.log(256.0))
    context = np.zeros(len(gram), dtype=np.int64)
    rows = [costs]
    nodes = np.zeros(1, dtype=np.int64)
    for order in range(4):
        if order:
            context = context + before[order - 1] * size ** (order - 1)
        codes, place = np.unique(context, return_inverse=True)
        seen = np.zeros((len(codes), size, total))
        np.add.at(seen, (place, last, lang), n)
        keep = seen.sum(axis=(1, 2)) >= (LEAST_CONTEXT if order == 3 else 1)
        codes, seen = codes[keep], seen[keep]
        # the next shorter context of each: drop the symbol furthest back
        shorter = np.concatenate(rows)[nodes[codes % max(1, size ** (order - 1))]] if order else np.repeat(costs, len(codes), axis=0)
        kinds = (seen > 0).sum(axis=1, keepdims=True)
        whole = seen.sum(axis=1, keepdims=True) + kinds
        escape = np.where(whole > 0, kinds / np.maximum(whole, 1), 1.0)
        with np.errstate(divide="ignore"):
            costs_here = np.where(seen > 0, -np.log(seen / np.maximum(whole, 1)), shorter - np.log(escape))
        grown = np.tile(nodes, size) if order else np.zeros(1, dtype=np.int64)
        first = sum(len(r) for r in rows)
        grown[codes] = first + np.arange(len(codes))
        nodes = grown
        rows.append(costs_here)
    table = np.concatenate(rows).reshape(-1, total).astype(np.float32)
    return ContextTrees(languages, symbols, int(symbols[0x20]), size, nodes, table)


def code_lengths(trees: ContextTrees, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Nats that each language's tree needs for each text."""
    symbols = trees.symbols[_READ[data]]
    context = np.zeros(len(symbols), dtype=np.int64)
    for back in (3, 2, 1):
        context = context * trees.size + _history(symbols, bounds, back, trees.space)
    each = trees.costs[trees.nodes[context] * trees.size + symbols]
    out = np.zeros((len(bounds) - 1, len(trees.languages)))
    full = np.flatnonzero(np.diff(bounds)) if trees.languages else []
    if len(full):
        out[full] = np.add.reduceat(each, bounds[:-1][full], axis=0, dtype=np.float64)
    return out


def has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of the joined texts hold a letter of any script."""
    start, end = bounds[:-1], bounds[1:]
    out = np.zeros(len(start), dtype=bool)
    latin = np.flatnonzero(_READ[data] != 0x20)
    latin = latin[data[latin] < 128]
    out[np.searchsorted(bounds, latin, side="right") - 1] = True
    for i in np.flatnonzero(~out & (end > start)).tolist():
        out[i] = any(map(str.isalpha, data[start[i]:end[i]].tobytes().decode()))
    return out


def likeliest(trees: ContextTrees, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each text's language (one past the last for none) and its posterior probability."""
    n, letters = len(bounds) - 1, has_letter(data, bounds)
    if not trees.languages:
        return np.zeros(n, dtype=np.int64), np.zeros(n)
    nats = code_lengths(trees, data, bounds)
    share = np.exp(nats.min(axis=1, keepdims=True) - nats)
    share /= share.sum(axis=1, keepdims=True)
    return np.where(letters, nats.argmin(axis=1), len(trees.languages)), np.where(letters, share.max(axis=1), 0.0)


def _predict(trees: ContextTrees):
    names = np.array([*trees.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                n = len(bounds) - 1
                best, score = likeliest(trees, data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n), pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=["doc_id", "lang_pred", "score"])

    return run


def train_language_id(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ContextTrees:
    """Learn from ``doc_id, text, lang``: at most ``sample_docs`` whole texts of each language."""
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.withColumn("place", order).where(F.col("place") <= sample_docs).select("doc_id").distinct()
    texts = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").where("lang is not null").select("lang", "text")
    counts = texts.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    return learn_languages(list(zip(*(counts[c].to_pylist() for c in ("lang", "gram", "n")))))


def predict_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; the score is the language's posterior probability.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no language was learned.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_predict(trees), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all ids that no model here learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    trees = train_language_id(docs.where(~held_out(F.col("doc_id"))))
    out = predict_languages(docs, trees)
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
