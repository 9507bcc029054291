"""Words and word shingles of whole Arrow text columns, computed with array operations.

A word is a maximal run of bytes other than space, tab and line breaks (or, where asked, than any ASCII
punctuation); A-Z count as a-z. Words and
shingles are known by 64-bit hashes, which are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Text bytes worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
#: Bytes that part words: white space, or everything in ASCII but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[i for i in range(128) if not chr(i).isalnum()]] = True
_BYTE = np.random.Generator(np.random.PCG64(20240301)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_EXACT = _BYTE.copy()
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers = tuple(np.concatenate([np.ones(1, dtype=np.uint64),
                                        np.full(size - 1, base, dtype=np.uint64)]).cumprod(dtype=np.uint64)
                        for base in (_BASE, pow(_BASE, -1, 2**64)))
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    start: np.ndarray    # first byte of each word, in the joined bytes of the texts
    end: np.ndarray      # byte after each word
    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray     # the joined bytes
    bounds: np.ndarray   # byte range of each text in ``data``


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row, data, bounds)`` for consecutive rows of at most ``limit`` bytes, or one longer row.

    Text ``row + i`` is ``data[bounds[i]:bounds[i + 1]]``; null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def where_texts(docs: DataFrame, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes ``keep``, which is given joined texts and the byte range of each.

    Rows are judged where they are read, so that no text is moved or joined back to its verdict.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                yield batch.slice(row, len(bounds) - 1).filter(pa.array(keep(data, bounds)))

    return docs.mapInArrow(run, docs.schema)


def words_of(data: np.ndarray, bounds: np.ndarray, parted_by: np.ndarray = SPACES) -> Words:
    """Split joined texts into words; no word crosses from one text into the next."""
    n = len(data)
    inside = ~parted_by.take(data)
    first, last = inside.copy(), inside.copy()
    if n:
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE.take(data) * power[:n], out=total[1:])
    hashes = mixed((total[end] - total[start]) * inverse[start])
    return Words(start, end, hashes, np.searchsorted(start, bounds), data, bounds)


def exact_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each byte range, with A-Z told from a-z."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_EXACT.take(data) * power[:len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start])


def start_hashes(words: Words, sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """For each size, one hash for the first ``size`` bytes of every word, or for all of a shorter one."""
    power, inverse = _power_tables(len(words.data) + 1)
    total = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE.take(words.data) * power[:len(words.data)], out=total[1:])
    for size in sizes:
        yield mixed((total[np.minimum(words.start + size, words.end)] - total[words.start]) * inverse[words.start])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words."""
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(min(size, len(hashes))):
        runs[:len(hashes) - i] = mixed(runs[:len(hashes) - i] + hashes[i:] * np.uint64(2 * i + 3))
    return runs[:max(0, len(hashes) - size + 1)]


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, and each text's range in them.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    runs = run_hashes(words.hashes, size)
    sets = []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        whole = b - a < size
        sets.append(run_hashes(words.hashes[a:b], b - a) if whole else np.unique(runs[a:b - size + 1]))
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)), ends
