"""Groups spellings that differ by one character and names the usual spelling of each.

Two words are neighbours if one inserted, deleted or replaced character turns
one into the other: their common prefix and common suffix then cover all of the
longer word but one character. Such a pair shares two thirds of the longer word
as a prefix, as a suffix, or a third at each end, so words are dealt into tiles
by these parts, and each tile compares its words block by block as matrices of
code points. A part that very many words share is split into several tiles, one
for each pair of its blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import materialize

MIN_CHARS, MIN_COUNT = 5, 3
TILE_WORDS = 512
_CELLS = 1 << 22    # characters compared at once; bounds a tile's memory, however long its words are
_PAIRS = "a string, n_a long, b string, n_b long"
_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in ``text``, A-Z lower-cased; a null text has none."""
    folded = F.translate(F.col("text").cast("string"), _ASCII, _ASCII.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(folded, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))).alias("word"))


def word_counts(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of rows ``n``, for words of enough characters and rows."""
    return (words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _matrix(words: list[str], width: int, pad: int) -> np.ndarray:
    """Code points of each word, padded with a value that no other matrix pads with."""
    codes = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width).copy()
    codes[np.arange(width) >= np.array([len(w) for w in words])[:, None]] = pad
    return codes


def single_edits(words: list[str]) -> list[tuple[int, int]]:
    """Positions of all pairs of distinct words that one inserted, deleted or replaced character separates."""
    lengths = np.array([len(w) for w in words])
    found = []
    for longest in np.unique(lengths):
        rows, others = np.flatnonzero(lengths == longest), np.flatnonzero((lengths == longest) | (lengths == longest - 1))
        step, width = max(1, math.isqrt(_CELLS // (int(longest) + 1))), int(longest) + 1
        for i in range(0, len(rows), step):
            ours = [words[r] for r in rows[i:i + step]]
            for j in range(0, len(others), step):
                theirs = [words[o] for o in others[j:j + step]]
                common = sum((_matrix(a, width, 1 << 30)[:, None] == _matrix(b, width, 1 << 31)[None]).argmin(axis=2)
                             for a, b in ((ours, theirs), ([w[::-1] for w in ours], [w[::-1] for w in theirs])))
                for x, y in zip(*np.nonzero(common >= longest - 1)):
                    a, b = int(rows[i + x]), int(others[j + y])
                    if words[a] != words[b] and (lengths[b] < longest or a < b):
                        found.append((a, b))
    return found


def _compare_tile(tile: pa.Table) -> pa.Table:
    counts = dict(zip(tile.column("word").to_pylist(), tile.column("n").to_pylist()))
    words = list(counts)
    pairs = [(words[a], words[b]) for a, b in single_edits(words)]
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.string()), "n_a": pa.array([counts[a] for a, _ in pairs], pa.int64()),
                     "b": pa.array([b for _, b in pairs], pa.string()), "n_b": pa.array([counts[b] for _, b in pairs], pa.int64())})


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Pairs ``a, n_a, b, n_b`` of the distinct ``words`` (``word``, ``n``) that differ by one character, each pair once."""
    parts = []
    for longest in (F.length("word"), F.length("word") + 1):
        most = F.ceil((longest - 1) * 2 / 3).cast("int")
        least = longest - most    # shared at both ends where neither end shares ``most``
        parts += [F.xxhash64(F.lit(i), longest, part) for i, part in enumerate((
            F.left("word", most), F.right("word", most), F.concat(F.left("word", least), F.right("word", least))))]
    keyed = materialize(words.select("word", "n", F.explode(F.array_distinct(F.array(*parts))).alias("part")), "word-parts")
    large = keyed.groupBy("part").agg(F.ceil(F.count("*") / tile_words).alias("blocks")).where("blocks > 1")
    tiles = max(1, math.ceil(keyed.count() / tile_words))
    block = F.pmod(F.xxhash64("word"), F.col("blocks"))
    tiled = keyed.join(large, "part", "left").select(
        "word", "n", F.explode(F.when(F.col("blocks").isNull(), F.array(F.pmod("part", F.lit(tiles)))).otherwise(
            F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.xxhash64("part", F.least(block, other), F.greatest(block, other))))).alias("tile"))
    pairs = tiled.groupBy("tile").applyInArrow(_compare_tile, _PAIRS)
    first = F.col("a") < F.col("b")
    ordered = {"a": F.when(first, F.col("a")).otherwise(F.col("b")), "n_a": F.when(first, F.col("n_a")).otherwise(F.col("n_b")),
               "b": F.when(first, F.col("b")).otherwise(F.col("a")), "n_b": F.when(first, F.col("n_b")).otherwise(F.col("n_a"))}
    return pairs.select(*(c.alias(name) for name, c in ordered.items())).distinct()


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = 2) -> DataFrame:
    """The usual spelling of every frequent word in ``words`` (one row per occurrence, column ``word``).

    ``form`` is the neighbour with most occurrences (ties: the first in code-point
    order) if it has at least ``ratio`` times as many, ``root`` the end of the chain
    of forms, ``n_near`` the number of neighbours. Null and short words are left
    out, repeated rows count as occurrences, other columns are ignored, and an
    empty table gives no rows.
    """
    counts = materialize(word_counts(words, min_chars, min_count), "word-counts")
    pairs = near_words(counts)
    each = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))))
    best = each.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    forms = materialize(counts.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n")), "spelling-forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of words with a form. Each pass doubles the steps followed; counts grow with every step, so few are needed."""
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return links
