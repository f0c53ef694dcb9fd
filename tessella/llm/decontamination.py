"""Benchmark passages in training documents, found by spaced seeds.

A seed looks at a stretch of words through a fixed mask that ignores some
positions, so a passage is found even where words were replaced. Seeds of the
benchmark and of the documents meet in an equality join; around each hit the two
texts are laid over each other and the longest stretch with few enough replaced
words is measured.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.filters import FILTER_BITS, hash_filter, may_contain
from tessella.llm.words import ALPHANUMERIC, chunks, mix, split_words
from tessella.session import materialize, table_path

#: Positions that count. Wherever a fifth of 12 to 23 words is replaced, one of the masks still fits between; longer
#: stretches split into such pieces, of which one has no larger share replaced than the whole.
MASKS = ("11101111", "111010001011", "11000110111", "110111011", "111001000111", "111110101", "110001011011")
MIN_WORDS = 12
_MISMATCH = 4      # equal words that outweigh a replaced one: overlaps are at least 80% equal


def _seeds(words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all stretches under one mask."""
    n = len(words.hashes) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.full(n, int(mask, 2), np.uint64)
    factors = mix(np.arange(1, len(mask) + 1, dtype=np.uint64)) | np.uint64(1)
    for at in (i for i, bit in enumerate(mask) if bit == "1"):
        total += words.hashes[at:at + n] * factors[at]
    whole = np.flatnonzero(words.room()[:n] >= len(mask))
    return whole, mix(total[whole])


def _benchmark(batches, masks):
    for batch in batches:
        texts, words, keys, places = batch.column("text"), [], [], []
        for row in range(len(texts)):
            own = split_words(texts.slice(row, 1), ALPHANUMERIC)
            seeds = [_seeds(own, mask) for mask in masks]
            words.append(own.hashes.view(np.int64))
            keys.append(np.concatenate([s[1] for s in seeds]).view(np.int64))
            places.append(np.concatenate([s[0] for s in seeds]))
        many = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(words, many), pa.array(keys, many),
                                          pa.array(places, many)], ["item_id", "words", "keys", "places"])


def _regions(batches, masks, packed, reach):
    """Stretches of documents with seeds that the filter lets pass, at most ``reach`` words from one to the next."""
    span = max(map(len, masks))
    for batch in batches:
        out = [[], [], [], [], []]
        for first, part in chunks(batch.column("text")):
            words = split_words(part, ALPHANUMERIC)
            found = []
            for mask in masks:
                at, hashes = _seeds(words, mask)
                passed = np.flatnonzero(may_contain(packed.value, hashes))
                passed = passed[may_contain(packed.value, hashes[passed] >> np.uint64(FILTER_BITS))]
                found.append((at[passed], hashes[passed]))
            at, hashes = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            rows = np.searchsorted(words.bounds, at, "right") - 1
            cuts = np.flatnonzero((np.diff(at) > reach) | (np.diff(rows) > 0)) + 1
            for group in np.split(np.arange(len(at)), cuts) if len(at) else ():
                row = rows[group[0]]
                a = max(words.bounds[row], at[group[0]] - 2 * span)
                b = min(words.bounds[row + 1], at[group[-1]] + 2 * span)
                for column, value in zip(out, (first + row, a - words.bounds[row], words.hashes[a:b].view(np.int64),
                                               hashes[group].view(np.int64), at[group] - a)):
                    column.append(value)
        many = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int64()),
             *(pa.array(x, many) for x in out[2:])], ["doc_id", "start", "words", "keys", "places"])


def longest_overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int, int]:
    """The longest stretch with at most a fifth of its words replaced when ``item`` starts at word ``shift`` of ``text``.

    Returns its first equal word, the end of its last one, the number of equal words, and its length with replaced words at the ends.
    """
    a, b = max(0, shift), min(len(text), shift + len(item))
    equal = text[a:b] == item[a - shift:b - shift]
    sums = np.concatenate(([0], np.cumsum(np.where(equal, 1, -_MISMATCH))))
    begins = np.searchsorted(-np.minimum.accumulate(sums), -sums)  # for each end, the first begin with a balance of 0 or more
    lengths = np.arange(len(sums)) - begins
    end = int(np.argmax(lengths))
    same = np.flatnonzero(equal[begins[end]:end]) + a + begins[end]
    return (int(same[0]), int(same[-1]) + 1, len(same), int(lengths[end])) if len(same) else (a, a, 0, 0)


def _overlaps(texts: pa.Array, items: pa.Array, shifts: pa.Array) -> pa.Array:
    found = [longest_overlap(np.asarray(t.values), np.asarray(i.values), s.as_py()) for t, i, s in zip(texts, items, shifts)]
    columns = np.array(found, np.int64).reshape(-1, 4).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["a", "b", "n_equal", "n"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                       min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns, per document and item that share one, the longest overlap of at
    least ``min_words`` words (12 or more), at most a fifth of them replaced:
    ``doc_id``, ``item_id``, ``start_word`` and ``end_word`` (exclusive) from its first
    to its last equal word, and ``n_equal``. Words are runs of letters and digits,
    compared without regard to A-Z case. Null and empty texts share nothing, nor
    do shorter ones. Repeated documents or items give one row.

    The documents are read once; a fixed-size filter of the benchmark's seeds
    keeps all but possible hits out of the join.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                        .mapInArrow(lambda b: _benchmark(b, masks),
                                    "item_id long, words array<long>, keys array<long>, places array<long>")
                        .withColumn("item", F.monotonically_increasing_id()), "benchmark-seeds")
    keys = items.select(F.explode("keys").alias("k"))
    packed = docs.sparkSession.sparkContext.broadcast(hash_filter(keys, "k", F.shiftrightunsigned("k", FILTER_BITS)))

    # An overlap may have a fifth of its words replaced in one go, so seeds that far apart belong to one region.
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    reach = longest // (_MISMATCH + 1) + max(map(len, masks))

    regions = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                          .mapInArrow(lambda b: _regions(b, masks, packed, reach),
                                      "doc_id long, start long, words array<long>, keys array<long>, places array<long>")
                          .withColumn("region", F.monotonically_increasing_id()), "benchmark-regions")
    seeds = lambda table, name: table.select(name, F.explode(F.arrays_zip("keys", "places")).alias("s")).select(
        name, F.col("s.keys").alias("key"), F.col("s.places").alias(f"{name}_place"))
    hits = (seeds(regions, "region").join(seeds(items, "item"), "key")
            .select("region", "item", (F.col("region_place") - F.col("item_place")).alias("shift")).distinct())
    overlap = F.arrow_udf(_overlaps, "a long, b long, n_equal long, n long")
    return (hits.join(regions.select("region", "doc_id", "start", F.col("words").alias("text_words")), "region")
            .join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
            .withColumn("o", overlap("text_words", "item_words", "shift"))
            .where(F.col("o.n") >= min_words)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(
                F.col("o.n"), F.col("o.n_equal"), (-F.col("start") - F.col("o.a")).alias("at"),
                (F.col("start") + F.col("o.b")).alias("end_word"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.at")).alias("start_word"), "best.end_word", "best.n_equal"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages quoted in ``documents``."""
    return benchmark_overlaps(spark.read.parquet(table_path(data_dir, "documents")),
                              spark.read.parquet(table_path(data_dir, "benchmark")))
