"""Benchmark decontamination: training passages query an inverted index of test items.

The index holds BM25 weights, scaled so that a passage with all words of an item scores 1 for it. Items
stand in blocks, and for every word the largest weight of each block is known. A passage first gets an
upper bound for every block, from its rarer words and as if it held all common ones; where one reaches the threshold, its words walk through their postings
(block-max WAND) and meet only items that may still reach it. Every item found is then compared word
for word: runs of its question and of its answer must stand in the passage.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import PUNCTUATION, Words, run_hashes, text_chunks, words_of
from tidepool.sources.tables import read_table

#: Share of an item's BM25 weight that a passage must hold.
THRESHOLD = 0.6
#: Share of the three-word runs of question and answer that must stand in the passage.
OVERLAP = 0.5
RUN_WORDS = 3
#: Items indexed for one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
ITEMS_PER_INDEX = 1_000
BLOCK = 4
#: Items of up to this many words share an index; longer ones are kept apart by length.
SHORT_ITEM = 64
#: Words in a larger share of the items are common.
COMMON = 0.02
K1, B = 1.2, 0.75


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence or line is its answer, what stands before is the question."""
    parts = re.findall(r"\S.*?(?:[.?!](?=\s)|\n|$)", text, re.S)
    return ("".join(x + " " for x in parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _runs(texts: tuple[str, ...]) -> list[tuple[int, np.ndarray]]:
    """For each text the run length (shorter for a text of fewer words) and its runs' hashes."""
    w = _words(texts)
    spans = list(zip(w.offsets[:-1], w.offsets[1:]))
    return [(min(RUN_WORDS, b - a), run_hashes(w.hashes[a:b], min(RUN_WORDS, b - a))) for a, b in spans]


def _words(texts: list[str] | tuple[str, ...]) -> Words:
    (_, data, bounds), = text_chunks(pa.array(texts, pa.string()), limit=1 << 62)
    return words_of(data, bounds, PUNCTUATION)


class TestItems:
    """BM25 index of some test items of like length."""

    def __init__(self, ids: list[int], texts: list[str]):
        w = _words(texts)
        lengths = np.diff(w.offsets)
        item = np.repeat(np.arange(len(ids)), lengths)
        self.ids, self.stride = ids, int(lengths.max())
        self.parts = list(zip(*(_runs(x) for x in zip(*map(question_and_answer, texts)))))
        self.terms, term = np.unique(w.hashes, return_inverse=True)
        key, times = np.unique(term * len(ids) + item, return_counts=True)
        term, item = key // len(ids), key % len(ids)
        held = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((len(ids) - held + 0.5) / (held + 0.5))
        weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        weight /= np.bincount(item, weight, len(ids))[item]
        self.starts, self.items, self.weights = np.searchsorted(term, np.arange(len(self.terms) + 1)), item, weight
        self.block_max = np.zeros((len(self.terms), -(-len(ids) // BLOCK)), dtype=np.float32)
        np.maximum.at(self.block_max, (term, item // BLOCK), weight)
        self.term_max = self.block_max.max(axis=1)
        self.common = held > max(1, COMMON * len(ids))
        granted = np.bincount(item, weight * self.common[term], len(ids))
        self.granted = np.maximum.reduceat(granted, np.arange(0, len(ids), BLOCK)).astype(np.float32)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.terms >> np.uint64(44)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are in the index, and as which term."""
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.terms, hashes[some]), len(self.terms) - 1)
        true = self.terms[term] == hashes[some]
        return some[true], term[true]

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items (by position) that score at least ``threshold`` for distinct query terms."""
        postings = [(self.items[a:b].tolist(), self.weights[a:b].tolist(), t)
                    for t, a, b in zip(terms.tolist(), self.starts[terms].tolist(), self.starts[terms + 1].tolist())]
        at, found = [0] * len(postings), []
        end = len(self.ids)
        while True:
            order = sorted((p[0][i] if i < len(p[0]) else end, k) for k, (p, i) in enumerate(zip(postings, at)))
            bound, pivot = 0.0, end
            for item, k in order:
                bound += float(self.term_max[postings[k][2]])
                if item == end or bound >= threshold:
                    pivot = item
                    break
            if pivot == end:
                return found
            block = pivot // BLOCK
            ahead = [k for item, k in order if item <= pivot]
            reach = float(self.block_max[[postings[k][2] for item, k in order if item < (block + 1) * BLOCK], block].sum())
            if reach < threshold:
                pivot = (block + 1) * BLOCK     # nothing in this block can reach the threshold
            elif order[0][0] == pivot:
                score = sum(postings[k][1][at[k]] for k in ahead)
                if score >= threshold:
                    found.append((pivot, score))
                pivot += 1
            for item, k in order:
                if item < pivot:
                    items = postings[k][0]
                    while at[k] < len(items) and items[at[k]] < pivot:
                        at[k] += 1


def _passages(index: TestItems, words, threshold: float) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``(text, first word, last word, terms)`` of passages whose bound reaches the threshold in a block.

    A passage is two strides long and starts every stride, so some passage holds any item whole.
    """
    hit, term = index.places(words.hashes)
    if not len(hit):
        return
    # common words alone can reach the threshold, so a text without rarer ones is searched too
    rare = ~index.common[term]
    every, hit, term = (hit, term), hit[rare], term[rare]
    sizes = np.diff(words.offsets)
    first = np.concatenate([[0], np.cumsum(-(-sizes // index.stride))])
    text = np.searchsorted(words.offsets, hit, side="right") - 1
    piece = first[text] + (hit - words.offsets[text]) // index.stride
    # a word counts once for each piece, however often it stands there
    piece, term = np.divmod(np.unique(piece * len(index.terms) + term), len(index.terms))
    cuts = np.flatnonzero(np.diff(piece, prepend=-1))
    bounds = np.zeros((first[-1] + 1, index.block_max.shape[1]), dtype=np.float32)
    for at in range(0, len(cuts), 1024):
        some = cuts[at:at + 1024]
        stop = cuts[at + 1024] if at + 1024 < len(cuts) else len(term)
        bounds[piece[some]] = np.add.reduceat(index.block_max[term[some[0]:stop]], some - some[0], axis=0)
    pair = bounds[:-1].copy()
    more = np.ones(len(pair), dtype=bool)
    more[first[1:][sizes > 0] - 1] = False      # a text's last piece has none after it
    pair[more] += bounds[1:][more]
    for p in np.flatnonzero((pair + index.granted >= threshold).any(axis=1)).tolist():
        i = int(np.searchsorted(first, p, side="right")) - 1
        a = int(words.offsets[i] + (p - first[i]) * index.stride)
        b = min(int(words.offsets[i + 1]), a + 2 * index.stride)
        yield i, a, b, np.unique(every[1][np.searchsorted(every[0], a):np.searchsorted(every[0], b)])


def _overlap(part: tuple[int, np.ndarray], hashes: np.ndarray) -> float:
    """Share of the part's word runs that stand in the passage; 1 for a part without words."""
    size, runs = part
    return float(np.isin(runs, run_hashes(hashes, size)).mean()) if size else 1.0


def _find(indexes: list[TestItems]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, data, bounds in text_chunks(batch.column("text")):
                words = words_of(data, bounds, PUNCTUATION)
                for index in indexes:
                    for i, a, b, terms in _passages(index, words, THRESHOLD):
                        for item, score in index.search(terms, THRESHOLD):
                            question, answer = (_overlap(part, words.hashes[a:b]) for part in index.parts[item])
                            if question >= OVERLAP and answer >= OVERLAP:
                                out.append((batch.column("doc_id")[row + i].as_py(), index.ids[item], a - int(words.offsets[i]), score, question, answer))
            columns = zip(*out) if out else [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "item_id", "first_word", "score", "question", "answer"])

    return run


def _indexes(items: pa.Table) -> list[TestItems]:
    """Indexes of items of like length, each of bounded size; items without words take no part."""
    rows = sorted((max(SHORT_ITEM, 4 ** math.ceil(math.log(n, 4))), i, t) for i, t in zip(items["item_id"].to_pylist(), items["text"].to_pylist())
                  if i is not None and (n := len((t or "").split())))
    out = []
    for _, same in groupby(rows, key=lambda x: x[0]):
        same = list(same)
        out += [TestItems([x[1] for x in part], [x[2] for x in part]) for part in (same[k:k + ITEMS_PER_INDEX] for k in range(0, len(same), ITEMS_PER_INDEX))]
    return out


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Test items that stand in training documents.

    Returns, for each such ``doc_id`` and ``item_id``, the best passage: ``first_word`` (counted from
    0), its BM25 ``score`` (share of the item's weight, 0 to 1) and the shares of the ``question`` and
    ``answer`` found in it. Null and empty texts match nothing.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        one = texts.mapInArrow(_find(_indexes(part)), "doc_id long, item_id long, first_word long, score double, question double, answer double")
        found = one if found is None else found.unionByName(one)
    best = F.max(F.struct("score", (-F.col("first_word")).alias("place"), "question", "answer")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.score", "best.question", "best.answer")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
