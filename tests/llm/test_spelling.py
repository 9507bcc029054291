"""Spelling variants of small vocabularies, held against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import spelling


def one_error(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(texts):
    n = {}
    for t in texts:
        for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            n[w] = n.get(w, 0) + 1
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_error(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    root = {}
    for w in n:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return sorted((w, form[w], root[w], n[w], len(near[w]), n.get(form[w])) for w in n) if n else []


def variants(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    return sorted(tuple(r) for r in spelling.spelling_variants(df.withColumn("n", F.lit("x"))).collect())


def test_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abéÿ", k=rng.randint(4, 9))) for _ in range(150)] + ["letter", "leter", "lettter", "lettr", "aaaaaa", "aaaaa", "aaaaaaa", "x" * 300, "x" * 299]
    words += [w[:i] + w[i + 1:] for w in words[:40] for i in [rng.randrange(len(w))]]
    rows = [" ".join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in rng.choices(words, [1 / (1 + i % 17) for i in range(len(words))], k=400)) for _ in range(20)]
    rows += [None, "", "12 + 3", "letter-letter_letter Δletter", "abab" * 3]
    expected = plain_variants(rows)
    assert any(r[2] not in (r[0], r[1]) for r in expected)      # chains of forms
    assert variants(spark, rows) == expected


def test_parts_of_the_vocabulary_lose_no_pair(spark, monkeypatch):
    rng = random.Random(2)
    monkeypatch.setattr(spelling, "PART_WORDS", 50)
    monkeypatch.setattr(spelling, "_STEP", 16)
    rows = [" ".join(["".join(rng.choices("ab", k=rng.randint(5, 8)))] * 3) for _ in range(400)]
    assert variants(spark, rows) == plain_variants(rows)


@pytest.mark.parametrize("texts", [[], [None, ""], ["lonely lonely lonely words"]])
def test_vocabularies_without_pairs(spark, texts):
    assert variants(spark, texts) == plain_variants(texts)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "_PIECE", 7)
    text = "some words, and a longwordthatgoeson for a while"
    assert "".join(spelling._pieces(text)) == text
    assert [w for p in spelling._pieces(text) for w in spelling.WORD.findall(p)] == spelling.WORD.findall(text)


def test_index_finds_replaced_and_missing_letters():
    words = ["abcde", "abxde", "abcdef", "bcde", "acde", "abcd", "edcba"]
    table = np.zeros((len(words), 6), dtype=np.uint32)
    for row, w in zip(table, words):
        row[:len(w)] = [ord(c) for c in w]
    index = spelling.PositionIndex(table, np.array([len(w) for w in words]))
    assert sorted(zip(*(x.tolist() for x in index.near(5)))) == [(0, 1), (0, 3), (0, 4), (0, 5), (1, 0)]
