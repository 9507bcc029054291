"""Nearest vectors by multi-index hashing over learned binary codes.

Vectors are rotated so that their signs make good codes (iterative quantisation, fitted on a bounded
sample together with the search radius). Codes are cut into substrings, each with its own index. If
two codes differ in at most ``r`` bits, some substring differs in at most its share of ``r``; probing
every substring's index up to that share therefore retrieves every code within the radius. What is
found is ranked by the exact distance of the original vectors.

The rows are dealt into parts, each indexed by one task, and every block of queries visits every part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

SAMPLE_ROWS = 4096
PART_ROWS = 16_384
QUERY_BLOCK = 2_048
SUBSTRING_BITS = 16
#: Share of true neighbours, in the sample, whose codes lie within the radius.
SAMPLE_RECALL = 0.985


@dataclass
class Codes:
    """A learned rotation to binary codes and the radius to search."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector with its code cut into integers of ``SUBSTRING_BITS`` bits."""
        bits = (vectors - self.mean) @ self.rotation > 0
        short = -bits.shape[1] % SUBSTRING_BITS
        return np.packbits(np.pad(bits, ((0, 0), (0, short))), axis=1).view(">u2").astype(np.int64)


_ONES = np.array([bin(i).count("1") for i in range(1 << SUBSTRING_BITS)], dtype=np.uint8)


def learn_codes(sample: np.ndarray, neighbours: int, rounds: int = 40) -> Codes:
    """Fit the rotation, then the smallest radius that reaches ``SAMPLE_RECALL`` in the sample."""
    mean = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    flat = (sample - mean) @ axes.T
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(axes), len(axes))))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (u @ v).T
    codes = Codes(mean, axes.T @ turn, 0)
    cut = codes.substrings(sample)
    apart = []
    for i in range(0, len(sample), max(1, len(sample) // 256)):
        d = ((sample - sample[i]) ** 2).sum(axis=1)
        d[i] = np.inf
        near = np.argsort(d, kind="stable")[:min(neighbours, len(d) - 1)]
        apart += _ONES[cut[near] ^ cut[i]].sum(axis=1).tolist()
    codes.radius = int(np.quantile(apart, SAMPLE_RECALL, method="higher")) if apart else len(axes)
    return codes


class MultiIndex:
    """The codes of one part, indexed by each substring."""

    def __init__(self, cut: np.ndarray):
        self.cut = cut
        self.order = np.argsort(cut, axis=0, kind="stable")
        self.values, self.starts = [], []
        for j in range(cut.shape[1]):
            values, starts = np.unique(cut[self.order[:, j], j], return_index=True)
            self.values.append(values)
            self.starts.append(np.append(starts, len(cut)))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        m = len(code)
        found = np.zeros(len(self.cut), dtype=bool)
        for j in range(m):
            # shares r_j with sum(r_j + 1) = radius + 1: a code missed by all differs in more bits
            share = (radius + 1) // m - 1 + (j < (radius + 1) % m)
            if share < 0:
                continue
            hit = np.flatnonzero(_ONES[self.values[j] ^ code[j]] <= share)
            starts, sizes = self.starts[j][hit], np.diff(self.starts[j])[hit]
            if len(hit):
                at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found[self.order[at, j]] = True
        near = np.flatnonzero(found)
        return near[_ONES[self.cut[near] ^ code].sum(axis=1) <= radius]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1) if len(flat) else values.reshape(0, 1)


def _search(codes: Codes, k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and queries.num_rows:
            vectors, ids = _matrix(rows["vector"]), rows["id"].to_numpy()
            index = MultiIndex(codes.substrings(vectors))
            asked = _matrix(queries["vector"])
            for query, vector, code in zip(queries["id"].to_pylist(), asked, codes.substrings(asked)):
                radius, most = codes.radius, len(code) * SUBSTRING_BITS
                near = index.within(code, radius)
                near = near[ids[near] != query]
                while len(near) < k and radius < most:
                    radius = min(most, radius + SUBSTRING_BITS // 2)
                    near = index.within(code, radius)
                    near = near[ids[near] != query]
                score = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                out += zip([query] * len(best), ids[near[best]].tolist(), score[best].tolist())
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of each row chosen by ``is_query``.

    Distances are Euclidean, in double precision; ties go to the smaller id. Vectors that are null, all
    zero, hold a null or non-finite component or lack the table's usual length take no part. An id that
    repeats counts once, with its first vector in order.
    """
    v = F.col(vector_col)
    sound = v.isNotNull() & F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(v, lambda x: x != 0)
    rows = (vectors.where(sound).select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector"), is_query.alias("asked"))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asked").alias("asked")).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usual = max(lengths, key=lambda x: (x["n"], x["length"]))
    rows = rows.where(F.size("vector") == usual["length"])
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    codes = learn_codes(_matrix(sample["vector"]), k)
    parts, blocks = -(-usual["n"] // PART_ROWS), max(1, -(-usual["asked"] // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    left = dealt(rows, "part", parts, "block", blocks).groupBy("part", "block")
    right = dealt(rows.where("asked"), "block", blocks, "part", parts).groupBy("part", "block")
    found = left.cogroup(right).applyInArrow(_search(codes, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every row whose id is divisible by 100."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
