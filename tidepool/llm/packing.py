"""Best-fit packing of documents into training sequences under conflicts.

A sequence must not hold two documents of one source or of one group of duplicates. Open sequences are
kept in order of their free space, each with a bitmap of its sources and one of its duplicate groups.
A document, longest first, goes to the fullest sequence that has room for it and no conflict: the search
starts at the least free space that suffices and moves on until a sequence is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.tokens import Encoder, vocabulary_path
from tidepool.llm.words import text_chunks
from tidepool.session import written
from tidepool.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Documents packed together by one task; each lot leaves only its last sequences less than full.
LOT_DOCS = 4096


class Sequences:
    """Open sequences, ordered by free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.order: list[tuple[int, int]] = []   # free space, number
        self.sources: list[int] = []
        self.groups: list[int] = []

    def place(self, length: int, source: int, group: int) -> tuple[int, int]:
        """Put a document into the tightest compatible sequence; returns its number and offset."""
        at = bisect_left(self.order, (length, -1))
        while at < len(self.order):
            number = self.order[at][1]
            if not (self.sources[number] & source or self.groups[number] & group):
                free = self.order.pop(at)[0]
                break
            at += 1
        else:
            number, free = len(self.sources), self.capacity
            self.sources.append(0)
            self.groups.append(0)
        self.sources[number] |= source
        self.groups[number] |= group
        if free > length:
            insort(self.order, (free - length, number))
        return number, self.capacity - free


def _bits(values: pd.Series) -> list[int]:
    """A bit for every value that occurs more than once; others, and null, conflict with nothing."""
    times = Counter(values.dropna())
    bit = {v: 1 << i for i, v in enumerate(sorted(v for v, n in times.items() if n > 1))}
    return [bit.get(v, 0) if pd.notna(v) else 0 for v in values]


def _pack(capacity: int):
    def run(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.assign(rest=lot.n_tokens % capacity).sort_values(["rest", "doc_id", "n_tokens"], ascending=[False, True, True])
        open_ones, out, whole = Sequences(capacity), [], []
        for doc, n, rest, source, group in zip(lot.doc_id, lot.n_tokens, lot.rest, _bits(lot.source), _bits(lot.cluster)):
            whole += [(doc, start, capacity) for start in range(0, n - rest, capacity)]
            if rest:
                number, offset = open_ones.place(rest, source, group)
                out.append((number, offset, doc, n - rest, rest))
        first = len(open_ones.sources)
        out += [(first + i, 0, doc, start, size) for i, (doc, start, size) in enumerate(whole)]
        packed = pd.DataFrame(out, columns=["sequence_id", "offset", "doc_id", "first_token", "n_tokens"], dtype="int64")
        if len(lot):
            packed["sequence_id"] += int(lot.lot.iloc[0]) << 32
        return packed

    return run


def pack_documents(lengths: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Plan sequences of at most ``capacity`` tokens from ``doc_id, n_tokens, source, cluster``.

    Returns one row for each piece of a document: ``sequence_id, offset`` (its place there), ``doc_id,
    first_token, n_tokens``. A document longer than a sequence fills whole ones of its own, and only
    what is left is packed with others. Every token is placed once; documents without tokens have no
    row. Null sources and clusters conflict with nothing.
    """
    lots = max(1, -(-lengths.count() // LOT_DOCS))
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(lots))
    return (lengths.where("n_tokens > 0").select("doc_id", "n_tokens", "source", "cluster", lot.alias("lot")).groupBy("lot")
            .applyInPandas(_pack(capacity), "sequence_id long, offset long, doc_id long, first_token long, n_tokens long"))


def document_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, source, cluster``: token counts of whole texts, exact copies as clusters."""
    path = vocabulary or vocabulary_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.read(path)
        for batch in batches:
            n = [encoder.count(data, bounds) for _, data, bounds in text_chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(n) if n else [], pa.int64()), batch.column("source"), batch.column("cluster")],
                                             names=["doc_id", "n_tokens", "source", "cluster"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("cluster"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, source string, cluster long")


def with_duplicate_groups(lengths: DataFrame, groups: DataFrame) -> DataFrame:
    """``lengths`` with groups of near duplicates as clusters; texts without words keep that of their exact copies."""
    found = groups.where("n_shingles > 0").groupBy("doc_id").agg(F.min("component_id").alias("component"))
    return lengths.join(found, "doc_id", "left").withColumn("cluster", F.coalesce("component", "cluster")).drop("component")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens from all documents, near duplicates apart."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(written(with_duplicate_groups(document_lengths(docs), near_duplicates(docs, shingle_words=4)), "lengths"))
