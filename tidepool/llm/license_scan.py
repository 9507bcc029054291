"""License scan: texts are aligned with license templates by the patience method.

Words that occur once in the template and once in the passage are anchors. The longest run of anchors
that keeps its order in both is trusted; the gaps between them are aligned in the same way. The share of
the template's words that find a partner is its coverage. The words that tell a license from others like it
must all find theirs, with no foreign word between them.

Only passages that hold a template's rarest words are aligned. Each is cut around one occurrence of such
a word, so that a notice repeated in a document does not spoil its own anchors.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.licenses import MARKS, TEMPLATES
from tidepool.llm.words import PUNCTUATION, text_chunks, words_of
from tidepool.sources.tables import read_table

COVERAGE = 0.8


def _increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        if k:
            below[i] = piles[k - 1]
        tops[k:k + 1], piles[k:k + 1] = [v], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = below[i]
    return out[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing in both sequences."""
    pairs, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in at]
        kept = [anchors[i] for i in _increasing([y for _, y in anchors])]
        pairs += kept
        if kept:
            edges = [(a0 - 1, b0 - 1), *kept, (a1, b1)]
            open_parts += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(pairs)


class Template:
    """The words of one license text and where to look for it."""

    def __init__(self, name: str, words: np.ndarray, spread: Counter, marks: list[list[int]]):
        self.name, self.words = name, words.tolist()
        self.slack = 3 + len(words) // 5
        self.marks = [at for mark in marks if (at := self._places(mark))]
        # More words than may be missing, those in the fewest templates first: a passage that covers
        # enough of the template holds one of them.
        once = sorted(set(self.words), key=lambda w: (spread[w], self.words.count(w), self.words.index(w)))
        missing, self.keys = int((1 - COVERAGE) * len(words)), []
        while once and sum(self.words.count(w) for w in self.keys) <= missing:
            self.keys.append(once.pop(0))
        if self.marks:      # must all be there, so the rarest of them is enough
            self.keys = [min((self.words[i] for at in self.marks for i in at), key=lambda w: (spread[w], self.words.count(w)))]

    def _places(self, mark: list[int]) -> list[int]:
        """Where the mark's words stand in the template, in order; empty if one is missing."""
        at: list[int] = []
        for word in mark:
            start = at[-1] + 1 if at else 0
            if word not in self.words[start:]:
                return []
            at.append(self.words.index(word, start))
        return at

    def is_named(self, pairs: list[tuple[int, int]]) -> bool:
        """Whether every mark is aligned without a foreign word inside."""
        to = dict(pairs)
        return all(all(i in to for i in at) and to[at[-1]] - to[at[0]] + 1 == sum(at[0] <= i <= at[-1] for i in to) for at in self.marks)


def _word_lists(texts: list[str]) -> list[np.ndarray]:
    (_, data, bounds), = text_chunks(pa.array(texts, pa.string()), limit=1 << 62)
    w = words_of(data, bounds, PUNCTUATION)
    return [w.hashes[a:b] for a, b in zip(w.offsets, w.offsets[1:])]


def _templates(texts: list[tuple[str, str]]) -> list[Template]:
    words = _word_lists([t for _, t in texts])
    spread = Counter(x for one in words for x in set(one.tolist()))
    marks = {name: [x.tolist() for x in _word_lists(MARKS[name])] for name, _ in texts if name in MARKS}
    return [Template(name, one, spread, marks.get(name, [])) for (name, _), one in zip(texts, words) if len(one)]


def _best_spans(template: Template, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """``(aligned words, first word, last word, coverage)`` of the places where the text covers the template."""
    done = -1
    size = len(template.words)
    for p in at.tolist():
        if p <= done:
            continue
        best = None
        for place in [i for i, w in enumerate(template.words) if w == words[p]]:
            start = max(done + 1, p - place - template.slack)
            pairs = align(template.words, words[start:p - place + size + template.slack].tolist())
            if len(pairs) >= COVERAGE * size and template.is_named(pairs) and (best is None or len(pairs) > best[0]):
                best = (len(pairs), start + pairs[0][1], start + pairs[-1][1])
        if best:
            done = best[2]
            yield *best, best[0] / size


def _scan(templates: list[Template]):
    keys = np.unique(np.array([k for t in templates for k in t.keys], dtype=np.uint64))
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[keys >> np.uint64(48)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, data, bounds in text_chunks(batch.column("text")):
                w = words_of(data, bounds, PUNCTUATION)
                hit = np.flatnonzero(maybe[w.hashes >> np.uint64(48)])
                hit = hit[np.isin(w.hashes[hit], keys)]
                text = np.searchsorted(w.offsets, hit, side="right") - 1
                for i in np.unique(text).tolist():
                    a, b = int(w.offsets[i]), int(w.offsets[i + 1])
                    own, places = w.hashes[a:b], hit[text == i] - a
                    spans = [(*span, t.name) for t in templates
                             for span in _best_spans(t, own, places[np.isin(own[places], np.array(t.keys, dtype=np.uint64))])]
                    taken: list[tuple[int, int]] = []
                    for _, first, last, coverage, name in sorted(spans, reverse=True):
                        if all(last < x or y < first for x, y in taken):
                            taken.append((first, last))
                            said = data[w.start[a + first]:w.end[a + last]].tobytes().decode("utf-8", "replace")
                            out.append((batch.column("doc_id")[row + i].as_py(), name, first, last - first + 1, coverage, said))
            columns = zip(*out) if out else [[]] * 6
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "license", "first_word", "n_words", "coverage", "said"])

    return run


def scan_licenses(docs: DataFrame, texts: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id, license, first_word, n_words, coverage, said`` for every license text found.

    A text is found where at least ``COVERAGE`` of a template's words stand in order; case and
    punctuation don't matter. Where several templates fit one place, the one with the most aligned words
    counts. A notice that stands in a document twice gives two rows. Null and empty texts give none.
    """
    texts_of = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts_of.mapInArrow(_scan(_templates(texts)), "doc_id long, license string, first_word long, n_words long, coverage double, said string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
