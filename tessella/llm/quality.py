"""Quality rules on compressibility.

Text that compresses far better than prose repeats itself; text that hardly
compresses isn't language. Short texts compress less than long ones, so the
accepted band depends on length. Both the whole text and its fixed-size chunks
must lie in their band: chunks catch a bad stretch inside a good text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.words import SPACES, chunks, split_words, window_hashes
from tessella.session import table_path

CHUNK = 4096
#: Compressed size over size: accepted band of texts up to so many bytes. The upper limits lie above ordinary text in
#: Latin, Greek, Cyrillic, Arabic, Indic and East Asian scripts and, from 1,000 bytes on, below base64 (0.75 and more). In
#: shorter texts the two overlap. Random words, at 0.58, only stand out beyond 6,400 bytes.
BANDS = ((100, 0.6, 1.4), (400, 0.4, 1.15), (1_000, 0.3, 0.92), (1_600, 0.3, 0.77), (4_000, 0.25, 0.72), (6_400, 0.25, 0.65),
         (float("inf"), 0.2, 0.57))
_SYMBOLS = b"#*$%&|<>"
_WINDOW = 5


def repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in five-word windows that the text has twice or more."""
    words = split_words(texts, fold_case=False)
    windows, rows = window_hashes(words.hashes, _WINDOW), words.rows()
    whole = np.flatnonzero(words.room()[:len(windows)] >= _WINDOW)
    keys = windows[whole] * (2 * rows[whole].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    if len(twice):
        hits = whole[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        np.add.at(covered, hits, 1)
        np.add.at(covered, hits + _WINDOW, -1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    return np.diff(words.bounds), np.diff(inside[words.bounds])


def ratios(text: bytes, compressor) -> tuple[float, float, float]:
    """Compressed size over size: of the text, and least and greatest of its chunks (the text's own if it fits in one)."""
    if not text:
        return 1.0, 1.0, 1.0
    whole = len(compressor.compress(text)) / len(text)
    if len(text) <= CHUNK:
        return whole, whole, whole
    starts = [*range(0, len(text) - CHUNK, CHUNK), len(text) - CHUNK]  # the last chunk ends with the text
    parts = [len(compressor.compress(text[at:at + CHUNK])) / CHUNK for at in starts]
    return whole, min(parts), max(parts)


def in_band(length: int, least: float, greatest: float, bands) -> bool:
    _, low, high = next(b for b in bands if length <= b[0])
    return low <= least and greatest <= high


def _measure(texts: pa.Array, bands) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    columns: list[list] = [[] for _ in range(9)]
    for _, part in chunks(texts):
        n_words, repeated = repeated_words(part)
        for text, data, words, again in zip(part.to_pylist(), part.cast(pa.binary()).to_pylist(), n_words, repeated):
            text, data = text or "", data or b""
            lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
            whole, least, greatest = ratios(data, compressor)
            fits = (in_band(len(data), whole, whole, bands)
                    and (len(data) <= CHUNK or in_band(CHUNK, least, greatest, bands)))
            for column, value in zip(columns, (
                    int(words), len(text) - len(data) + len(data.translate(None, SPACES)),
                    len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), int(again),
                    whole, least, greatest, fits)):
                column.append(value)
    kinds = [pa.int64()] * 5 + [pa.float64()] * 3 + [pa.bool_()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in _FIELDS])


_FIELDS = ("n_words long", "word_chars long", "n_symbols long", "n_dup_lines long", "n_repeat_words long",
           "ratio double", "least_ratio double", "greatest_ratio double", "in_band boolean")


def quality_measures(docs: DataFrame, bands=BANDS) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``quality``: word counts, repetition, compression ratios, and the verdict ``in_band``.

    ``bands`` lists (longest size in bytes, least ratio, greatest ratio). A null text measures as an empty one.
    """
    measure = F.arrow_udf(lambda texts: _measure(texts, bands), ", ".join(_FIELDS))
    return docs.select(F.struct("*").alias("row")).withColumn("quality", measure(F.col("row.text").cast("string")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rules (ten words, at most a fifth of them repeated) and compression bands for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (quality_measures(docs).select("row.doc_id", "quality.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("in_band")).drop("in_band"))
