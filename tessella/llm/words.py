"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of characters other than ASCII white space; A-Z count
as lower case unless asked otherwise. Hashes are 64-bit, the same in every process, and computed with
whole-array arithmetic: a rolling sum over the bytes of a column gives the
hash of every word, and a rolling sum over the words the hash of every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 18      # bytes hashed at once; bounds the temporary arrays
CHUNK_BYTES = 1 << 20      # text handled at once; a longer text is a chunk of its own


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, b in (("up", self.base), ("down", self.inverse)):
                steps = np.full(max(n, 2 * len(self.up)), b, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = _Powers(0xD6E8FEB86659FD93)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_BYTE_VALUES = mix((_FOLDED + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
#: Word bytes when punctuation separates words too: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of a text column: row ``i`` holds words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def room(self) -> np.ndarray:
        """For every word, how many words its row has from it on."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hashes))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about ``limit`` bytes, each with its first row."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, word_bytes: np.ndarray = _IS_WORD, fold_case: bool = True) -> Words:
    """Hash every word (run of ``word_bytes``) of a string column; null texts have no words."""
    values = _BYTE_VALUES if fold_case else _EXACT_VALUES
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
        base = starts[at]
        piece = data[base:ends[upto - 1]]
        up, down = _BYTE_POWERS.upto(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[:-1], out=sums[1:])
        s, e = starts[at:upto] - base, ends[at:upto] - base
        hashes[at:upto] = mix((sums[e] - sums[s]) * down[s])
        at = upto
    return Words(hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on (empty if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _WORD_POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:n]) * down[:n] + np.uint64(width))
