"""The corpus pipeline on a small corpus made up for this test, in which it is known what must stay."""

import random

import pytest

import corpus_pipeline
from tidepool.session import written

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"xa": ("ba", "ke", "lo", "mi"), "xb": ("zu", "ich", "ver", "ung")}


def prose(rng, lang, n=60):
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_known_documents_survive(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: prose(rng, "xa" if i % 2 else "xb") for i in range(200)}
    junk = {i: prose(rng, "xa").replace(" ", "$$$ ### ") for i in range(200, 260)}
    item = prose(rng, "xa", 40).replace("\n", " ") + ". ba ke lo."
    gone = {300: texts[10], 301: texts[11].replace(" ", "  ").upper(), 302: texts[12] + "\n" + item, 303: None, 304: "12 34 !"}
    docs = [(i, t, None if i >= 300 else "xa" if i % 2 else "xb", f"s{i % 7}", 0) for i, t in {**texts, **junk, **gone}.items()]
    docs += [docs[20]] * 2      # repeated rows
    write(spark, tmp_path, docs, [(i, int(i < 200), 0) for i in range(260)], [(1, item), (2, None)])
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = written(stage(spark, left, str(tmp_path)), "stage")
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert sorted(r.doc_id for r in left.collect()) == list(range(200))
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in sequences.select("doc_id").distinct().collect()} == set(range(200))


@pytest.mark.parametrize("docs", [[], [(1, "some words of text", None, None, None), (2, None, None, None, None)]])
def test_tables_without_labels(spark, tmp_path, docs):
    write(spark, tmp_path, docs, [], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= {1}
