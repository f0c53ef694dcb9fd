"""Near-duplicate documents by similarity sketches, banding and exact verification.

A document's set is its distinct word shingles. Each distinct set gets a
sketch made in rounds of hashed bin placement: in round ``r`` every shingle
falls into one bin with a pseudorandom value, a bin keeps the smallest value
of the first round that reached it, and bins left empty after as many rounds as
there are bins are filled by a round of their own. So every bin is filled, two
sets agree in a bin with a probability equal to their similarity, and a long
document needs only one or two rounds. Sets that agree in all bins of some
band become candidates, and only exact set comparison makes a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.filters import hash_filter, may_contain
from tessella.llm.graph import components
from tessella.llm.words import chunks, mix, split_words, window_hashes
from tessella.session import materialize, table_path

BINS, BAND_ROWS = 125, 5
CELL_SHINGLES = 1_000_000  # shingles compared in one task (8 MB of hashes)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, part in chunks(texts):
        words = split_words(part)
        windows = window_hashes(words.hashes, width)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            if b - a >= width:
                yield np.unique(windows[a:b - width + 1])
            else:
                yield window_hashes(words.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One value per bin for a non-empty set of distinct hashes."""
    shift = np.uint64(64 - (2 * bins - 1).bit_length())
    out = np.full(bins, _EMPTY)
    done, step = 0, max(1, math.ceil(bins * (math.log(bins) + 1) / len(items)))
    while done < bins and (out == _EMPTY).any():
        rounds = np.arange(done, min(bins, done + step), dtype=np.uint64)[:, None]
        hashed = mix(items ^ mix(rounds + np.uint64(1)))
        np.minimum.at(out, (hashed % np.uint64(bins)).ravel().astype(np.int64),
                      ((rounds << shift) | (hashed >> (np.uint64(64) - shift))).ravel())
        done += step
    for b in np.flatnonzero(out == _EMPTY):
        r = np.array([bins + b], np.uint64)
        out[b] = ((r << shift) | (mix(items ^ mix(r + np.uint64(1))).min() >> (np.uint64(64) - shift)))[0]
    return out


def set_id(items: np.ndarray) -> int:
    """A 64-bit identity of a set of hashes."""
    return int(mix(np.array([mix(items).sum(dtype=np.uint64) ^ np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def _sketches(batches, width: int, bins: int, band_rows: int):
    odd = mix(np.arange(1, band_rows + 1, dtype=np.uint64)) | np.uint64(1)
    bands = np.arange(bins // band_rows, dtype=np.uint64)
    for batch in batches:
        sizes, nodes, keys = [], [], []
        for items in shingle_sets(batch.column("text"), width):
            sizes.append(len(items))
            nodes.append(set_id(items) if len(items) else None)
            keys.append(mix((sketch(items, bins).reshape(-1, band_rows) * odd).sum(axis=1, dtype=np.uint64) + bands)
                        .view(np.int64) if len(items) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "node", "bands"])


def _sets(batches, width: int, wanted):
    """Shingle sets of the texts that ``wanted``, a filter of text hashes, lets pass."""
    for batch in batches:
        passed = may_contain(wanted.value, np.asarray(batch.column("text_hash")))
        batch = batch.filter(pa.array(passed))
        sets = list(shingle_sets(batch.column("text"), width))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "items"])


def exact_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same nodes as all pairs with 100 * |A and B| >= percent * |A or B|.

    An inverted index from shingle to owners gives every exact intersection
    size; of the links found, those inside an already connected part are left out.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets) if len(sets) else np.empty(0, np.int64)
    order = np.argsort(flat, kind="stable")
    flat, owners = flat[order], owners[order]
    part = np.arange(len(sets))
    links = []
    for x, items in enumerate(sets):
        lo, hi = np.searchsorted(flat, items, "left"), np.searchsorted(flat, items, "right")
        shared = hi - lo > 1
        lo, n = lo[shared], (hi - lo)[shared]
        if not len(n):
            continue
        at = np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        both = np.bincount(owners[at], minlength=x + 1)[:x]
        near = np.flatnonzero(100 * both >= percent * (sizes[:x] + sizes[x] - both))
        for root in np.unique(part[near]):
            if root != part[x]:
                y = near[part[near] == root][0]
                links.append((int(nodes[y]), int(nodes[x])))
                part[part == root] = part[x]
    return links


def _cell_links(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    cell = cell.drop_duplicates("node").sort_values("node")
    return pd.DataFrame(exact_links(cell["node"].to_numpy(), list(cell["items"]), percent), columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bins: int = BINS,
                    band_rows: int = BAND_ROWS) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id``
    reachable over links, itself included) and ``kept`` (it is that document),
    one row per input row. Two documents are linked when ``100 * |A and B| >=
    percent * |A or B|``. A text with fewer than ``width`` words is one shingle;
    a null, empty or blank text has none and is linked with nothing. Repeated
    rows share a component and are all kept or dropped alike; a null ``doc_id``
    counts as larger than any other.

    Equal sets are merged first, so copies never meet in pairs. Distinct sets
    with a band in common form candidate groups; each group is compared
    exactly inside one task, or, when it holds more than ``CELL_SHINGLES``
    shingles, block against block over many tasks.
    """
    return judged_texts(docs, width, percent, bins, band_rows).drop("text_hash")


def judged_texts(docs: DataFrame, width: int = 5, percent: int = 80, bins: int = BINS,
                 band_rows: int = BAND_ROWS) -> DataFrame:
    """:func:`near_duplicates` with ``text_hash`` (``xxhash64``), which tells documents with a null or repeated ``doc_id`` apart."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    table = materialize(texts.mapInArrow(
        lambda batches: _sketches(batches, width, bins, band_rows),
        "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"), "sketches")

    banded = table.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")).alias("first"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    bucket = Window.partitionBy("band")
    candidates = materialize(
        banded.select("node", F.explode("bands").alias("band"))
        .select("node", F.min("node").over(bucket).alias("a"), F.max("node").over(bucket).alias("z"))
        .where("a <> z").select("a", F.col("node").alias("b")).distinct(), "candidates")
    groups = components(candidates)
    groups = groups.union(groups.select(F.col("component").alias("node"), "component").distinct())

    # Small groups share cells; a large one is cut into blocks and every pair of its blocks is a cell.
    members = materialize(banded.select("node", "first", "n_shingles").join(groups, "node"), "members")
    weight = members.groupBy("component").agg(F.sum("n_shingles").alias("w"))
    total = weight.agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    cells = max(1, math.ceil(total / CELL_SHINGLES))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    whole = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(cells)).alias("group"),
                             F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    crossed = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.col("component").alias("group"), F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))
    placed = (members.join(weight.withColumn("blocks", F.ceil(F.col("w") / CELL_SHINGLES).cast("int")), "component")
              .withColumn("cell", F.explode(F.when(F.col("blocks") == 1, whole).otherwise(crossed)))
              .select("node", "cell", F.col("first.doc_id").alias("first_id"),
                      F.col("first.text_hash").alias("first_hash")))
    wanted = materialize(placed.groupBy("node", "first_id", "first_hash").agg(F.collect_list("cell").alias("cells")), "cells")
    passing = docs.sparkSession.sparkContext.broadcast(hash_filter(wanted, "first_hash"))
    sets = texts.mapInArrow(lambda batches: _sets(batches, width, passing), "doc_id long, text_hash long, items array<long>")
    links = (sets.join(wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
             .select("node", "items", F.explode("cells").alias("cell"))
             .groupBy("cell").applyInPandas(lambda cell: _cell_links(cell, percent), "a long, b long"))
    found = components(materialize(links, "links"))

    labelled = (table.groupBy("node").agg(F.min("doc_id").alias("least"))
                .join(found, "node", "left").select("node", "least", F.coalesce("component", "node").alias("root")))
    least = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    named = labelled.where("node is not null").join(least, "root").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (table.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on shingles of four words."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), width=4)
