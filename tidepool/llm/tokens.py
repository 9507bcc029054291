"""Byte-pair encoding of whole texts with a public vocabulary, one cached word at a time."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import cache

import numpy as np

from tidepool.llm.words import exact_hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Words remembered by one process; beyond this it starts anew.
CACHED_WORDS = 300_000
#: Slots of the table of token counts: a piece's count stands at the last bits of its hash until another one needs the place.
_SLOTS = 1 << 22


def _bytes(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: White space; beyond ASCII the first byte of its characters, which others have too.
_WHITE = _bytes([0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER, _STOP = _bytes(b for b in range(128) if chr(b).isalnum()), _bytes(b".,;:!?")


def vocabulary_path() -> str:
    """The default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes text as 16-bit token ids.

    The split pattern never joins text across a single space between two words, so a word with the
    space before it always has the same tokens, and most words of a corpus have been seen before.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.free_id = max(table.values()) + 1
        if self.free_id > 65535:
            raise ValueError("token ids must fit into 16 bits")
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._counted, self._counts = np.zeros(_SLOTS, dtype=np.uint64), np.zeros(_SLOTS, dtype=np.int32)

    @staticmethod
    @cache
    def read(path: str | None = None) -> Encoder:
        """The encoder of a vocabulary file; later tasks of one process share it and its words."""
        with open(path or vocabulary_path(), "rb") as f:
            return Encoder(f.read())

    def _encode(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), dtype="<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 16-bit integers."""
        if not text:
            return b""
        if any(x in text for x in ("  ", " \n", "\n ", "\t", "\r", "\xa0", " ", "　")) or text[0] == " " or text[-1] == " ":
            return self._encode(text)
        first, *rest = text.split(" ")
        known = self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(rest).difference(known):
            known[word] = self._encode(" " + word)
        return b"".join([self._encode(first), *map(known.__getitem__, rest)])

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of tokens of each of the joined texts.

        The split pattern always parts text before a single space or line break, after the latter, and between
        a letter and a stop. What lies between these places always has the same tokens, so every distinct piece is
        encoded once and its count looked up from then on. Texts in which a space meets white space are encoded whole.
        """
        n = np.zeros(len(bounds) - 1, dtype=np.int64)
        if not len(data):
            return n
        space, white = data == 0x20, _WHITE.take(data)
        start, end = bounds[:-1], bounds[1:]
        full = np.flatnonzero(end > start)
        plain = np.zeros(len(n), dtype=bool)
        plain[full] = ~space[start[full]] & ~space[end[full] - 1]
        meets = np.flatnonzero(space[:-1] & white[1:] | white[:-1] & space[1:])
        plain[np.searchsorted(bounds, meets, side="right") - 1] = False
        for i in full[~plain[full]].tolist():
            n[i] = len(self._bpe.encode_ordinary(data[start[i]:end[i]].tobytes().decode()))

        first = ~space
        first[1:] &= space[:-1]
        line = np.flatnonzero(data == 0x0A)
        line = line[(line > 0) & (line < len(data) - 1)]
        line = line[~white[line - 1] & ~white[line + 1]]
        first[line] = first[line + 1] = True
        first[1:] |= _STOP.take(data[1:]) & _LETTER.take(data[:-1])
        first[start[full]] = True
        begin = np.flatnonzero(first)
        stop = np.append(begin[1:], len(data))
        stop -= space[stop - 1] & (stop - 1 > begin)
        offsets = np.searchsorted(begin, bounds)
        bare = np.append(True, ~space[begin[1:] - 1])      # no space before it
        bare[offsets[:-1][full]] = True
        hashes = exact_hashes(data, begin, stop) ^ bare
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        counts = self._counts[slot]
        new = np.flatnonzero(self._counted[slot] != hashes)
        new = new[plain[np.searchsorted(offsets, new, side="right") - 1]]
        if len(new):
            order = new[np.argsort(hashes[new], kind="stable")]
            once = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
            some = order[once]
            encode, whole = self._bpe.encode_ordinary, data.tobytes()
            pieces = zip(bare[some].tolist(), begin[some].tolist(), stop[some].tolist())
            found = np.array([len(encode(("" if b else " ") + whole[x:y].decode())) for b, x, y in pieces], dtype=np.int32)
            counts[order] = found[np.cumsum(once) - 1]
            self._counted[slot[some]], self._counts[slot[some]] = hashes[some], found
        total = np.append(0, np.cumsum(counts, dtype=np.int64))
        return np.where(plain, total[offsets[1:]] - total[offsets[:-1]], n)
