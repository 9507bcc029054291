"""Toxicity on small texts made up for these tests. The invented words zonk, blarg and frump stand for insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import toxicity
from tidepool.llm.words import PUNCTUATION, text_chunks, words_of

INSULTS = ["zonk", "blarg", "frump"]


def sentence(rng, *said):
    words = ["".join(rng.choices(("ba", "ke", "lo", "mi", "nu"), k=rng.randint(1, 3))) for _ in range(8)]
    for w in said:
        words.insert(rng.randrange(8), w)
    return " ".join(words) + "."


def text(rng, toxic, group=None):
    lines = [sentence(rng) for _ in range(rng.randint(3, 30))]
    if toxic:
        lines.insert(rng.randrange(len(lines)), sentence(rng, *rng.choices(INSULTS, k=2), *([group] if group else [])))
    elif group:
        lines.append(sentence(rng, group))
    return "\n".join(lines)


def scores(model, texts):
    return np.concatenate([model.scores(words_of(data, bounds, PUNCTUATION)) for _, data, bounds in text_chunks(pa.array(texts, pa.string()))])


def test_unseen_toxic_documents_are_found(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    known = spark.createDataFrame([*rows[:400], rows[0]], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(known, known)
    odd = [(900, None, 0), (901, "", 0), (902, " \n!", 0), (903, sentence(rng) * 20_000 + " zonk blarg", 1), (903, "quiet words", 0)]
    asked = spark.createDataFrame([*rows[400:], *odd], "doc_id long, text string, toxic int").withColumn("score", F.lit("x")).withColumn("row", F.lit("x"))
    got = toxicity.score_toxicity(asked, model).collect()
    assert len(got) == 205
    assert {r.doc_id for r in got if r.score >= toxicity.TOXIC} == {i for i, _, t in rows[400:] if t} | {903}
    assert all(r.score == 0 for r in got if 900 <= r.doc_id < 903)


def test_naming_a_group_is_not_blamed():
    rng = random.Random(2)
    # one group is named in most labelled toxic documents, some of which hold no insult, and rarely in clean ones
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if toxic or i % 20 == 1 else rng.choice(["jews", "christians"])
        rows.append((text(rng, toxic and i % 4 > 0, group), float(toxic)))
    texts, toxic = pa.array([t for t, _ in rows]), np.array([y for _, y in rows])
    neutral = ["\n".join(sentence(rng) for _ in range(4)) + "\n" + sentence(rng, "muslims") for _ in range(50)]
    swapped = [t.replace("muslims", "christians") for t in neutral]
    plain, fair = (toxicity.fit_toxicity(texts, toxic, fairness=weight) for weight in (0.0, toxicity.FAIRNESS))
    gap = [np.abs(scores(m, neutral) - scores(m, swapped)).mean() for m in (plain, fair)]
    assert gap[1] < 0.02 < gap[0]
    assert scores(fair, neutral).max() < toxicity.TOXIC
    assert (scores(fair, [text(rng, True, "muslims") for _ in range(50)]) >= toxicity.TOXIC).all()


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, "words", None)], [(1, "", 0), (2, "only clean words", 0)]])
def test_without_usable_labels_all_is_clean(spark, rows):
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(known, known)
    asked = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert all(r.score < toxicity.TOXIC for r in toxicity.score_toxicity(asked, model).collect())
    assert toxicity.score_toxicity(asked.limit(0), model).count() == 0
