"""Spelling variants: words of a corpus that differ from a more frequent word by one letter.

The vocabulary is searched through a bit-sliced position index: for every position and letter, one bitset of
the words that have that letter there. Reading a word letter by letter, word-parallel recurrences keep the
set of words equal so far and those with one error so far; a word that lacks a letter is read on with its
positions shifted by one.

Two words with one error between them agree outside one third of their letters. Each word is filed under
what is left of it without each third, so near words always meet in one part of the vocabulary, and every
part has an index of its own.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LEAST_LETTERS, LEAST_TIMES = 5, 3
#: A word is a variant of one that is at least so many times as frequent.
FORM_RATIO = 2
#: Vocabulary entries in one part of the index, on average.
PART_WORDS = 20_000
#: Characters read at once, and distinct words that a task counts before it passes them on.
_PIECE, _COUNTED = 1_000_000, 500_000
#: Bitset words held by one step of the search.
_STEP = 1 << 18


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that cut no word."""
    start = 0
    while len(text) - start > _PIECE:
        end = start + _PIECE
        while end < len(text) and WORD.match(text[end]):
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            for piece in _pieces(text.as_py() or ""):
                seen.update(WORD.findall(piece.translate(_LOWER)))
            if len(seen) > _COUNTED:
                yield counted()
                seen.clear()
    yield counted()


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``word, n``: runs of letters in whole texts, A-Z in lower case, that are long and frequent enough."""
    counts = docs.select("text").mapInArrow(_count, "word string, n long").where(F.length("word") >= least_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def _sets(flags: np.ndarray) -> np.ndarray:
    """Bitsets of 64-bit words from rows of flags."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class PositionIndex:
    """Bitsets of ``words`` (rows of code points, 0 behind the last one) by position and letter."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        self.words, self.lengths = words, lengths
        self.letters, place = np.unique(words, return_inverse=True)
        self.place = place.reshape(words.shape)
        self.bits = [_sets(column[None, :] == np.arange(len(self.letters))[:, None]) for column in self.place.T]

    def near(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(a, b)``: words with ``size`` letters, and those that replace or lack one of them."""
        same, shorter = (_sets((self.lengths == n)[None, :])[0] for n in (size, size - 1))
        asked = np.flatnonzero(self.lengths == size)
        found = [(np.zeros(0, dtype=np.int64),) * 2]
        rows = max(1, _STEP // len(same))
        for block in (asked[i:i + rows] for i in range(0, len(asked), rows)):
            equal = np.full((len(block), len(same)), ~np.uint64(0))
            replaced, lacking = np.zeros_like(equal), np.zeros_like(equal)
            for i in range(size):
                letter = self.place[block, i]
                here = self.bits[i][letter]
                # words that lack a letter have all later ones one position earlier
                lacking = equal | (lacking & self.bits[i - 1][letter] if i else lacking)
                replaced = (replaced & here) | (equal & ~here)
                equal &= here
            hits = (replaced & same) | (lacking & shorter)
            row, word = np.nonzero(hits)
            bit = np.unpackbits(hits[row, word][:, None].view(np.uint8), axis=1, bitorder="little")
            which, offset = np.nonzero(bit)
            found.append((block[row[which]], word[which] * 64 + offset))
        a, b = (np.concatenate(x) for x in zip(*found))
        return a, b


def _links(part: pd.DataFrame) -> pd.DataFrame:
    """Near words of one part of the vocabulary, in both directions."""
    out = []
    for size, one in part.groupby("size"):
        one = one.drop_duplicates("word")
        points = [np.frombuffer(w.encode("utf-32-le"), dtype=np.uint32) for w in one.word]
        table = np.zeros((len(points), size), dtype=np.uint32)
        for row, p in zip(table, points):
            row[:len(p)] = p
        a, b = PositionIndex(table, np.array([len(p) for p in points])).near(int(size))
        word, n = one.word.to_numpy(), one.n.to_numpy()
        out += [pd.DataFrame({"word": word[x], "n": n[x], "near": word[y], "near_n": n[y]}) for x, y in ((a, b), (b, a))]
    links = pd.concat(out) if out else pd.DataFrame({"word": [], "n": [], "near": [], "near_n": []})
    return links.drop_duplicates(["word", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every ordered pair of words with exactly one inserted, deleted or replaced letter between them."""
    # size: letters of the longer word of a pair; third: where the error may be
    letters, size = F.length("word"), F.col("size")
    filed = words.withColumn("size", F.explode(F.array(letters, letters + 1))).withColumn("third", F.explode(F.array(*map(F.lit, range(3)))))
    start, end = (F.floor(size * (F.col("third") + i) / 3).cast("int") for i in (0, 1))
    rest = [F.substring("word", F.lit(1), start), F.substring("word", letters - (size - end) + 1, size - end)]
    parts = max(1, -(-6 * words.count() // PART_WORDS))
    part = F.pmod(F.xxhash64("size", "third", *rest), F.lit(parts))
    found = filed.select("word", "n", "size", part.alias("part")).groupBy("part").applyInPandas(_links, "word string, n long, near string, near_n long")
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that the forms lead to. Every round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = written(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES, ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words of ``docs`` (column ``text``) by spelling.

    Returns ``word, form, root, n, n_near, form_n`` for every word that is long and frequent enough. ``form``
    is its most frequent near word (ties: the smallest), if that is ``ratio`` times as frequent or more, else
    null; ``root`` is where the forms lead to, the word itself if it has none. Null and empty texts have no words; repeated rows count again.
    """
    words = written(count_words(docs, least_letters, least_times), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = F.col("best.order") * -1 >= ratio * F.col("n")
    near = written(near.select("word", "n_near", F.when(known, F.col("best.near")).alias("form"), F.when(known, -F.col("best.order")).alias("form_n")), "near")
    out = words.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
