"""Toxicity of documents by a classifier that does not blame the mention of a group of people.

Every word adds to the score of its sentence, by itself and by the letters it starts with; the strongest
sentences decide about the document (a smooth maximum). Documents are labelled, sentences are not.

Terms that name groups of people are often found in toxic text, so a plain classifier learns to blame
them. Here every labelled sentence with such a term has counterfactuals, the same sentence with another
term of its list in that place. Learning penalises the squared change of the score between them, so that
what a sentence says about a group counts and not which group it names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import PUNCTUATION, Words, start_hashes, text_chunks, words_of
from tidepool.sources.tables import read_table

#: Labelled documents that the classifier learns from: at most so many clean and toxic ones, none longer than so many characters.
SAMPLE_DOCS, SAMPLE_CHARS = (4000, 2000), 20_000
TOXIC = 0.5
#: Terms that can stand in each other's place, in lower case.
IDENTITIES = [
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("disabled", "deaf", "blind", "old", "young"),
]
#: Weight of the changes between counterfactual sentences, and pull of all weights towards 0.
FAIRNESS, SHRINK = 1.0, 1e-4

_SLOTS = 1 << 18
_STARTS = (4, 5, 6, 7, 8, 9, 10, 12, 1 << 30)     # bytes; the last one takes the whole word
#: A longer sentence counts as several.
_SENTENCE_WORDS = 40
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?\n"]] = True


def word_slots(words: Words) -> np.ndarray:
    """Places of each word's weights (words x starts)."""
    shift = np.uint64(64 - _SLOTS.bit_length() + 1)
    return np.column_stack([((h + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> shift for size, h in zip(_STARTS, start_hashes(words, _STARTS))]).astype(np.int32)


def sentence_starts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every sentence, and each text's range in these."""
    stops = np.cumsum(_STOP[words.data])[words.start] if len(words.start) else np.zeros(0, dtype=np.int64)
    first = np.ones(len(stops), dtype=bool)
    first[1:] = stops[1:] != stops[:-1]
    first[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    at = np.arange(len(stops))
    first |= (at - np.maximum.accumulate(np.where(first, at, 0))) % _SENTENCE_WORDS == 0
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, words.offsets)


def _smooth_max(x: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Logarithm of one plus the sum of ``exp(x) - 1`` over each range, for ``x`` from 0 up; no range may be empty.

    It is close to the largest ``x``, and sentences without any evidence add nothing, however many there are.
    """
    top = np.maximum.reduceat(x, ranges[:-1])
    rest = np.repeat(top, np.diff(ranges))
    return top + np.log(np.exp(-top) + np.add.reduceat(np.exp(x - rest) - np.exp(-rest), ranges[:-1]))


def _distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float = 0.0

    def scores(self, words: Words) -> np.ndarray:
        """Probability of toxic for each text; one without words scores 0."""
        out = np.zeros(len(words.offsets) - 1)
        starts, ranges = sentence_starts(words)
        full = np.flatnonzero(np.diff(ranges))
        if len(full):
            sentences = np.add.reduceat(self.weights[word_slots(words)].sum(axis=1), starts)
            out[full] = _sigmoid(_smooth_max(sentences, np.append(ranges[full], len(starts))) + self.bias)
        return out


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, identities: Sequence[Sequence[str]] = IDENTITIES, fairness: float = FAIRNESS,
                 steps: int = 150, rate: float = 0.05) -> ToxicityModel:
    """Raise the likelihood of the documents' labels by full gradient steps (Adam)."""
    vocabulary, word, starts, ranges = _read_sample(texts)
    held = np.flatnonzero(np.diff(ranges))
    toxic, ranges = toxic[held], np.append(ranges[held], len(starts))
    model = ToxicityModel(np.zeros(_SLOTS), -2.0)
    if not len(held):
        return model
    pairs, times = _counterfactuals(vocabulary, word, identities)
    slots, sentence = vocabulary.slots, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(word))))
    doc = np.repeat(np.arange(len(held)), np.diff(ranges))
    scale = _evidence(slots, word, doc[sentence], toxic)
    # only weights with evidence can differ from 0, and only words that have one count
    owner, place = np.nonzero(scale[slots])
    slot, size = slots[owner, place], len(slots)
    telling = np.flatnonzero(np.isin(word, owner))
    word, sentence = word[telling], sentence[telling]
    factor = np.full(_SLOTS, 1 / len(_STARTS))
    moment = speed = np.zeros(_SLOTS + 1)
    for step in range(1, steps + 1):
        each = np.bincount(owner, (scale * factor)[slot], size)
        sentences = np.bincount(sentence, each[word], len(starts))
        whole = _smooth_max(sentences, ranges)
        off = toxic - _sigmoid(whole + model.bias)
        share = np.exp(sentences - whole[doc]) * off[doc]
        slope = np.bincount(word, share[sentence], size)
        change = fairness * times * (each[pairs[:, 0]] - each[pairs[:, 1]])
        slope += np.bincount(pairs[:, 1], change, size) - np.bincount(pairs[:, 0], change, size)
        slope = scale * np.bincount(slot, slope[owner], _SLOTS) / len(held) - SHRINK * factor
        slope = np.append(slope, off.mean())
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        factor, model.bias = np.maximum(0, factor + move[:-1]), model.bias + float(move[-1])
    model.weights = scale * factor
    return model


def _evidence(slots: np.ndarray, word: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much more often than not a weight's words stand in toxic documents (log ratio, 0 if less often).

    Weights are learned in this scale, so that words of a single document can't explain its label.
    """
    pairs = _distinct(doc * len(slots) + word)
    doc, word = pairs // len(slots), pairs % len(slots)
    held = _distinct(np.repeat(doc, slots.shape[1]) * _SLOTS + slots[word].ravel())
    label = toxic[held // _SLOTS]
    bad, good = np.bincount(held % _SLOTS, label, _SLOTS), np.bincount(held % _SLOTS, 1 - label, _SLOTS)
    return np.maximum(0, np.log((bad + 1) / (toxic.sum() + 2)) - np.log((good + 1) / ((1 - toxic).sum() + 2)))


@dataclass
class _Vocabulary:
    hashes: np.ndarray   # sorted
    slots: np.ndarray


def _read_sample(texts: pa.Array) -> tuple[_Vocabulary, np.ndarray, np.ndarray, np.ndarray]:
    """The sample's distinct words, the word at each place, the first place of each sentence, and each text's range of sentences."""
    hashes, slots, starts, ranges, words, sentences = [], [], [], [np.zeros(1, dtype=np.int64)], 0, 0
    for _, data, bounds in text_chunks(texts):
        found = words_of(data, bounds, PUNCTUATION)
        first, span = sentence_starts(found)
        hashes.append(found.hashes)
        slots.append(word_slots(found))
        starts.append(first + words)
        ranges.append(span[1:] + sentences)
        words, sentences = words + len(found.hashes), sentences + len(first)
    if not words:
        return _Vocabulary(np.zeros(0, dtype=np.uint64), np.zeros((0, len(_STARTS)), dtype=np.int32)), *(np.zeros(0, dtype=np.int64),) * 2, np.zeros(1, dtype=np.int64)
    distinct, place, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    return _Vocabulary(distinct, np.concatenate(slots)[place]), word, np.concatenate(starts), np.concatenate(ranges)


def _counterfactuals(vocabulary: _Vocabulary, word: np.ndarray, identities: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Word pairs (term, term in its place) and the weight of each.

    The sentences' scores are sums over words, so a sentence and its counterfactual differ by the two
    terms alone, and all sentences with the same term can be counted together.
    """
    times = np.bincount(word, minlength=len(vocabulary.hashes))
    pairs, weight = [], []
    for group in identities:
        found = words_of(np.frombuffer(" ".join(group).encode(), dtype=np.uint8), np.array([0, len(" ".join(group).encode())]), PUNCTUATION)
        at = np.searchsorted(vocabulary.hashes, found.hashes)
        known = [int(i) for i, h in zip(at, found.hashes) if i < len(times) and vocabulary.hashes[i] == h]
        for a in known if len(known) > 1 else ():
            others = [b for b in known if b != a]
            pairs += [(a, b) for b in others]
            weight += [times[a] / len(others)] * len(others)
    return np.array(pairs, dtype=np.int64).reshape(-1, 2), np.array(weight, dtype=np.float64)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: tuple[int, int] = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS,
                   identities: Sequence[Sequence[str]] = IDENTITIES, fairness: float = FAIRNESS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most ``sample_docs`` whole clean and toxic texts are used, none of more than ``sample_chars`` characters,
    and one row of each id. Other labels than 0 and 1 are not learned from. Without any row all texts count as clean.
    """
    short = docs.where(F.length("text") <= sample_chars).select("doc_id")
    known = short.join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("double").alias("toxic")), "doc_id").distinct()
    clean, toxic = (known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs[label]) for label in (0, 1))
    # the sample is bounded, so its ids can go to where the texts are
    chosen = F.broadcast(clean.unionByName(toxic))
    texts = docs.where(F.length("text") <= sample_chars).select("doc_id", "text")
    rows = texts.join(chosen, "doc_id").dropDuplicates(["doc_id"]).select("text", "toxic").toArrow()
    return fit_toxicity(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), identities, fairness)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row, repeated ones too; a null text and one without words score 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                score = model.scores(words_of(data, bounds, PUNCTUATION))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(score)), pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def unseen(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are not learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    known = read_table(spark, folder, "labels").where(~unseen(F.col("doc_id"))).select("doc_id", "toxic")
    scored = score_toxicity(docs, train_toxicity(docs, known))
    return scored.select("doc_id", unseen(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
