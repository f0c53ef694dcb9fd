"""A cuckoo filter with bulk operations: approximate membership that also supports deletion."""

from __future__ import annotations

import numpy as np

from tessella.llm.words import mix

SLOTS = 4          # fingerprints per bucket
MAX_LOAD = 0.8     # share of slots filled before a filter counts as full
_MAX_KICKS = 1000


class CuckooFilter:
    """Fingerprints of up to 16 ``bits`` in buckets of four; a key lives in one of two buckets.

    ``contains`` never misses a key that was inserted and not removed; it may
    accept a foreign key (with 16 bits about one in 8,000). Keys are 64-bit hashes.
    """

    def __init__(self, table: np.ndarray, bits: int = 16):
        self.table, self.bits = table, bits

    @classmethod
    def sized(cls, keys: int, bits: int = 16) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, keys) / (SLOTS * MAX_LOAD)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16), bits)

    @classmethod
    def load(cls, data: bytes, bits: int = 16) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy(), bits)

    def dump(self) -> bytes:
        return self.table.tobytes()

    def room(self) -> int:
        """Keys that can still be inserted."""
        return int(self.table.size * MAX_LOAD) - int(np.count_nonzero(self.table))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = np.maximum(keys >> np.uint64(64 - self.bits), np.uint64(1)).astype(np.uint16)
        bucket = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, bucket, self._other(bucket, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(keys)
        return ((self.table[one] == mark[:, None]) | (self.table[two] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert distinct keys; False (with the filter unusable) if no place was found for some."""
        mark, bucket, other = self._places(keys)
        roomy = (self.table[bucket] == 0).sum(axis=1) >= (self.table[other] == 0).sum(axis=1)
        bucket = np.where(roomy, bucket, other)
        for turn in range(_MAX_KICKS):
            if not len(mark):
                return True
            # One key per bucket and turn: it takes a free slot or pushes a fingerprint to its other bucket.
            at, first = np.unique(bucket, return_index=True)
            rows = self.table[at]
            free = (rows == 0).any(axis=1)
            slot = np.where(free, (rows == 0).argmax(axis=1), (at + turn) % SLOTS)
            pushed = rows[np.arange(len(at)), slot]
            self.table[at, slot] = mark[first]
            waiting = np.ones(len(mark), bool)
            waiting[first] = False
            mark = np.concatenate((mark[waiting], pushed[~free]))
            bucket = np.concatenate((bucket[waiting], self._other(at[~free], pushed[~free])))
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that are in the filter."""
        mark, one, two = self._places(keys)
        for m, a, b in zip(mark, one, two):
            row = a if (self.table[a] == m).any() else b
            hits = np.flatnonzero(self.table[row] == m)
            if len(hits):
                self.table[row, hits[0]] = 0
