"""Character sequences of texts as packed integers."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

ORDER = 4  # characters of 16 bits that fit a 64-bit integer


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each 16-bit code: the lower-case letter, or a space for all that isn't part of a word."""
    table = np.full(1 << 16, 32, np.uint16)
    for code in range(1, 1 << 16):
        char = chr(code)
        if unicodedata.category(char)[0] in "LM":
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 and ord(lower) < 1 << 16 else code
    table[0] = 0
    return table


def _beyond(codes: np.ndarray) -> np.ndarray:
    """Stand-ins, from the range for private use, for letters whose codes take more than 16 bits; a space for the rest."""
    kinds, where = np.unique(codes, return_inverse=True)
    chars = [chr(code) for code in kinds]
    return np.array([0xE000 + ord(c.lower()) % 6400 if unicodedata.category(c)[0] in "LM" else 32 for c in chars], np.uint16)[where]


def sequences(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed four-character sequences of all texts, where each text's begin, and its number of letters.

    Runs of other characters count as one space; positions before a text are 0.
    """
    joined = "".join("\0" + (t or "").replace("\0", " ") for t in texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    beyond = np.flatnonzero(codes >= 1 << 16)
    rest = _beyond(codes[beyond]) if len(beyond) else 32
    codes = _letters()[np.where(codes < 1 << 16, codes, 32)]
    codes[beyond] = rest
    before = np.concatenate((codes[:1], codes[:-1]))
    codes = codes[(codes != 32) | ((before != 32) & (before != 0))]
    starts = np.flatnonzero(codes == 0)
    letters = np.diff(np.concatenate(([0], np.cumsum(codes > 32)))[starts])
    packed = codes.astype(np.int64)
    previous = packed
    for place in range(1, ORDER):
        previous = np.concatenate(([0], previous[:-1])) * (packed != 0)
        packed = packed | (previous << 16 * place)
    return packed[codes != 0], starts[:-1] - np.arange(len(starts) - 1), letters
