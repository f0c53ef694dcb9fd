"""Fixed-size membership filters, built where the data is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24
_LOW = (1 << FILTER_BITS) - 1


def hash_filter(hashes: DataFrame, *columns: str | Column) -> bytes:
    """A bit for the low ``FILTER_BITS`` of every value of the hash ``columns``: 2 MB, however many rows there are."""
    slots = hashes.select(F.explode(F.array(*(F.col(c).bitwiseAND(_LOW) + 1 if isinstance(c, str) else c.bitwiseAND(_LOW) + 1
                                              for c in columns))).alias("slot")).where("slot is not null")
    parts = (slots.groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, bits in parts:
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out.tobytes()


def may_contain(packed: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes the filter may know."""
    slots = (hashes.astype(np.uint64) & np.uint64(_LOW)).astype(np.int64)
    return np.frombuffer(packed, np.uint8)[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
