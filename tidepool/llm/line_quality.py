"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own shape and that of the lines next to it; neighbouring
lines tend to share a label. The forward-backward marginals, weighted by the length of the lines, give
the share of good text in the document, which is scaled to a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.language_id import held_out
from tidepool.llm.words import text_chunks, words_of
from tidepool.sources.tables import read_table

SAMPLE_DOCS = 4000
GOOD = 0.7
#: Pull of all weights towards 0, in lines.
SHRINK = 0.05
#: A line of a bad document is relabelled if it is good with at least this probability.
SURELY_GOOD = 0.9

_SHARES = np.array([0.002, 0.01, 0.03, 0.08, 0.2, 0.4, 0.7])
_SIZES = np.array([2, 4, 8, 16, 64, 256, 1024])
_WORD_SIZES = np.array([2.5, 3.5, 4.5, 5.5, 7, 9, 14])
BINS, FEATURES = 8, 9

_KIND = {name: np.zeros(256, dtype=bool) for name in ("upper", "digit", "stop", "mark")}
_KIND["upper"][65:91] = _KIND["digit"][48:58] = True
_KIND["stop"][[ord(c) for c in ".,;:?!'\"-()"]] = True
_KIND["mark"][33:127] = True
for _range in (slice(48, 58), slice(65, 91), slice(97, 123)):
    _KIND["mark"][_range] = False
_KIND["mark"] &= ~_KIND["stop"]


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape classes (lines x FEATURES) and byte lengths of all lines that hold a word, and each text's range in them."""
    w = words_of(data, bounds)
    starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    edges = np.append(starts, len(data))
    at = np.searchsorted(w.start, edges)
    words = np.diff(at)

    def per_line(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1, dtype=np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[cuts])

    length, count = np.maximum(np.diff(edges), 1), np.maximum(words, 1)
    again = np.zeros(len(w.hashes), dtype=bool)
    again[1:] = w.hashes[1:] == w.hashes[:-1]
    ends = data[w.end - 1]
    spelled = per_line(w.end - w.start, at)
    columns = [np.searchsorted(_SHARES, per_line(_KIND[k][data], edges) / length) for k in ("upper", "digit", "stop", "mark")]
    columns += [np.searchsorted(_SHARES, per_line(x, at) / count) for x in (again, _KIND["mark"][ends], ends == ord("!"))]
    columns += [np.searchsorted(_SIZES, length), np.searchsorted(_WORD_SIZES, spelled / count)]
    held = np.flatnonzero(words)
    return np.column_stack(columns)[held].astype(np.uint8), length[held], np.searchsorted(starts[held], bounds)


def _around(classes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Weight positions of each line: its own classes, those of the line before and of the line after."""
    own = classes.astype(np.int64) + 1 + np.arange(FEATURES) * (BINS + 1)
    width, none = FEATURES * (BINS + 1), np.arange(FEATURES) * (BINS + 1)
    before, after = np.empty_like(own), np.empty_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    full = np.flatnonzero(np.diff(ranges))
    before[ranges[:-1][full]] = after[ranges[1:][full] - 1] = none
    return np.concatenate([own, before + width, after + 2 * width], axis=1)


def _pass_on(x: np.ndarray, stay: float) -> np.ndarray:
    """Log-odds that a line's log-odds ``x`` give its neighbour."""
    return np.logaddexp(x + stay, 0) - np.logaddexp(x, stay)


def _chains(local: np.ndarray, ranges: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of good, each with the line's own, over all texts at once."""
    sizes = np.diff(ranges)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = ranges[:-1][order], sizes[order]
    forward, backward = local.copy(), local.copy()
    for t in range(1, int(sizes[0]) if len(sizes) else 0):
        n = np.searchsorted(-sizes, -t)
        at = first[:n] + t
        forward[at] += _pass_on(forward[at - 1], stay)
        at = first[:n] + sizes[:n] - 1 - t
        backward[at] += _pass_on(backward[at + 1], stay)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class LineField:
    weights: np.ndarray
    stay: float = 0.0
    cut: float = 0.5     # share of good text from which a document is good

    def marginals(self, around: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Probability of good for every line."""
        local = self.weights[around].sum(axis=1)
        forward, backward = _chains(local, ranges, self.stay)
        return _sigmoid(forward + backward - local)

    def fit(self, around: np.ndarray, ranges: np.ndarray, good: np.ndarray, chained: bool, steps: int = 120, rate: float = 0.1) -> None:
        """Raise the likelihood of the line labels by full gradient steps (Adam)."""
        inner = np.ones(len(good), dtype=bool)
        inner[ranges[:-1][np.diff(ranges) > 0]] = False
        inner = np.flatnonzero(inner)
        same = (good[inner] == good[inner - 1]).sum()
        moment = speed = np.zeros(len(self.weights) + 1)
        for step in range(1, steps + 1):
            local = self.weights[around].sum(axis=1)
            forward, backward = _chains(local, ranges, self.stay)
            off = good - _sigmoid(forward + backward - local)
            slope = np.bincount(around.ravel(), np.repeat(off, around.shape[1]), len(self.weights)) - SHRINK * self.weights
            a, b = forward[inner - 1], backward[inner]
            alike = _sigmoid(np.logaddexp(a + b, 0) + self.stay - np.logaddexp(a, b)).sum()
            slope = np.append(slope, (same - alike - self.stay) * chained) / max(1, len(good))
            moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
            move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
            self.weights, self.stay = self.weights + move[:-1], self.stay + float(move[-1])

    def scores(self, classes: np.ndarray, lengths: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Score of every text: its share of good text, scaled so that ``cut`` becomes ``GOOD``."""
        good = self.marginals(_around(classes, ranges), ranges)
        share = _weighted(good, lengths, ranges)
        return np.where(share < self.cut, GOOD * share / self.cut, GOOD + (1 - GOOD) * (share - self.cut) / (1 - self.cut))


def _weighted(good: np.ndarray, lengths: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    out, full = np.zeros(len(ranges) - 1), np.flatnonzero(np.diff(ranges))
    if len(full):
        at = ranges[:-1][full]
        out[full] = np.add.reduceat(good * lengths, at) / np.add.reduceat(lengths, at)
    return np.clip(out, 0, 1)


def _sampled_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column("text")):
            classes, lengths, ranges = line_features(data, bounds)
            parts = [slice(a, b) for a, b in zip(ranges[:-1], ranges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("quality").slice(row, len(parts)), pa.array([classes[p].tobytes() for p in parts], pa.binary()),
                                              pa.array([lengths[p].tolist() for p in parts], pa.list_(pa.int64()))], names=["quality", "classes", "lengths"])


def train_line_quality(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineField:
    """Fit the field on whole texts of at most ``sample_docs`` rows of ``doc_id, text, quality``.

    Documents are labelled, lines are not. Lines start with their document's label; those of bad
    documents that look like lines of good ones are then relabelled, before neighbours are tied.
    """
    chosen = labelled.where("quality is not null and text is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    rows = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").where("quality is not null").select("quality", "text")
            .mapInArrow(_sampled_lines, "quality int, classes binary, lengths array<long>").where("size(lengths) > 0").toArrow())
    field = LineField(np.zeros(3 * FEATURES * (BINS + 1)))
    if not rows.num_rows:
        return field
    lengths = rows["lengths"].to_pylist()
    ranges = np.concatenate([[0], np.cumsum([len(x) for x in lengths])]).astype(np.int64)
    lengths = np.concatenate(lengths)
    classes = np.frombuffer(b"".join(rows["classes"].to_pylist()), dtype=np.uint8).reshape(-1, FEATURES)
    around = _around(classes, ranges)
    label = rows["quality"].to_numpy().astype(np.float64)
    whole = np.repeat(label, np.diff(ranges))
    good = whole
    for _ in range(2):
        field.fit(around, ranges, good, chained=False)
        good = np.where(whole == 1, 1.0, (field.marginals(around, ranges) > SURELY_GOOD).astype(float))
    field.fit(around, ranges, good, chained=True)
    share = _weighted(field.marginals(around, ranges), lengths, ranges)
    field.cut = _best_cut(share, label)
    return field


def _best_cut(share: np.ndarray, label: np.ndarray) -> float:
    """The middle of the widest gap among the cuts that part the labels with the fewest errors."""
    order = np.argsort(share, kind="stable")
    s, y = np.concatenate([[0.0], share[order], [1.0]]), label[order]
    wrong = np.concatenate([[0], np.cumsum(y == 1)]) + np.concatenate([[0], np.cumsum((y == 0)[::-1])])[::-1]
    best = np.flatnonzero(wrong == wrong.min())
    at = best[np.argmax((s[1:] - s[:-1])[best])]
    return float(np.clip((s[at] + s[at + 1]) / 2, 0.01, 0.99))


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id, score`` for every row, from 0 (bad) to 1 (good); a text without words scores 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                score = field.scores(*line_features(data, bounds))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(score)), pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def quality_model(docs: DataFrame, labels: DataFrame) -> LineField:
    """The field learned from the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return train_line_quality(docs.select("doc_id", "text").join(known, "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
