"""Long passages that repeat across documents, from a sparse suffix array.

Only suffixes at content-selected positions are kept: each stretch of 50 words
selects, among its first 16 positions, the one whose next eight words have the
smallest hash. Equal stretches select the same place, so documents that share a
passage have suffixes with the same beginning. The suffixes are sorted, and
neighbours are compared with all the words around them that selected them. Those
that agree only in part are sorted once more by every stretch that reaches from
them to the left and right, so each has a neighbour that shares it.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.words import chunks, mix, split_words, window_hashes
from tessella.session import materialize, table_path

MIN_WORDS = 50
STRIDE = 16        # positions of which a stretch selects one
_ANCHOR_WORDS = 8
_NO_ID = np.iinfo(np.int64).min
_SUFFIX = "key long, around long, doc_id long, at int"
_MET = "shared boolean, other_id long, differs boolean"


def _suffixes(batches, min_words: int):
    """One row per selected suffix: the hash of its beginning, and the hashes of all stretches that selected it, from word ``at`` on."""
    for batch in batches:
        for first, part in chunks(batch.column("text")):
            words = split_words(part)
            stretches = window_hashes(words.hashes, min_words)
            starts = np.flatnonzero(words.room()[:len(stretches)] >= min_words)
            if not len(starts):
                continue
            grams = window_hashes(words.hashes, _ANCHOR_WORDS)
            selected = starts + sliding_window_view(grams, STRIDE).argmin(axis=1)[starts]
            new = np.flatnonzero(np.concatenate(([True], np.diff(selected) > 0)))
            ends = np.append(new[1:], len(starts))
            step = np.arange(len(starts)) - np.repeat(new, ends - new)
            around = np.add.reduceat(mix(stretches[starts] + step.astype(np.uint64)), new)
            rows = np.searchsorted(words.bounds, starts[new], "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(window_hashes(words.hashes, min_words - STRIDE + 1)[selected[new]].view(np.int64)),
                pa.array(around.view(np.int64)), batch.column("doc_id").take(pa.array(first + rows)),
                pa.array((starts[new] - words.bounds[rows]).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.append(new, len(starts)).astype(np.int32)), pa.array(stretches[starts].view(np.int64))),
            ], ["key", "around", "doc_id", "at", "stretches"])


def _neighbours(batches):
    """Compare sorted rows with the documents next to them, wherever a batch ends.

    Adds ``shared`` (a neighbour has the same ``key`` and ``around``), ``other_id`` (that
    neighbour) and ``differs`` (one of the two nearest has the same ``key`` only), and
    returns the rows for which one of both holds.
    """
    held, done = None, 0  # the first ``done`` documents have been compared and only serve as neighbours
    for batch in chain(batches, [None]):
        if batch is not None:
            if not batch.num_rows:
                continue
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        elif held is None:
            return
        key, around = np.asarray(held.column("key")), np.asarray(held.column("around"))
        ids = np.asarray(held.column("doc_id").fill_null(_NO_ID))
        change = (np.diff(key) != 0) | (np.diff(around) != 0) | (np.diff(ids) != 0)
        begins = np.concatenate(([0], np.flatnonzero(change) + 1, [len(key)]))
        upto = len(begins) - (1 if batch is None else 3)
        if upto <= done:
            continue
        at = begins[:-1]
        near = key[at[1:]] == key[at[:-1]]
        same = near & (around[at[1:]] == around[at[:-1]])
        either = lambda pairs: np.append(pairs, False) | np.append(False, pairs)
        other = np.where(np.append(False, same), np.roll(ids[at], 1), np.roll(ids[at], -1))
        edge = either(near & ~same)
        # Two documents at each edge, as the one beyond it may be the same as the first.
        edge = edge | np.append(same & edge[1:], False) | np.append(False, same & edge[:-1])
        unit = np.repeat(np.arange(done, upto), np.diff(begins)[done:upto])
        shared, differs = either(same)[unit], edge[unit]
        kept = np.flatnonzero(shared | differs)
        shared, differs, other = shared[kept], differs[kept], other[unit[kept]]
        rows = held.take(pa.array(begins[done] + kept))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(shared), pa.array(other, mask=~shared | (other == _NO_ID)), pa.array(differs)],
            [*rows.schema.names, "shared", "other_id", "differs"])
        back = max(upto - 2, 0)
        held, done = held.slice(begins[back]), upto - back


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that several documents of ``docs`` (``doc_id``, ``text``) hold.

    Returns one row per document and passage: ``doc_id``, ``start_word``,
    ``end_word`` (exclusive), and ``other_id``, a document that holds the passage or
    part of it. Overlapping matches are one passage. Words are compared without
    regard to A-Z case and white space. Null, empty and shorter texts have no
    passages; text that repeats only inside one document, or in repeated rows
    of it, isn't reported. ``min_words`` must be at least 24.

    Of suffixes that agree in all words around them, those of the two documents at
    each edge of their run stand for the others in the second sort, so copies
    aren't sorted twice.
    """
    suffixes = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                .mapInArrow(lambda b: _suffixes(b, min_words), f"{_SUFFIX}, stretches array<long>"))
    first = materialize(suffixes.repartition("key").sortWithinPartitions("key", "around", "doc_id", "at")
                        .mapInArrow(_neighbours, f"{_SUFFIX}, stretches array<long>, {_MET}"), "passage-suffixes")
    second = (first.where("differs").select("key", "doc_id", "at", F.posexplode("stretches").alias("step", "around"))
              .select("key", "around", "doc_id", (F.col("at") + F.col("step")).alias("at"))
              .repartition("key", "around").sortWithinPartitions("key", "around", "doc_id", "at")
              .mapInArrow(_neighbours, f"{_SUFFIX}, {_MET}"))
    span = lambda rows, more: rows.where("shared").select(
        "doc_id", F.col("at").cast("long").alias("start_word"), (F.col("at") + more + min_words).cast("long").alias("end_word"), "other_id")
    matches = span(first, F.size("stretches") - 1).union(span(second, F.lit(0)))
    spans = matches.groupBy("doc_id", "start_word").agg(
        F.max("end_word").alias("end_word"), F.min("other_id").alias("other_id"))
    order = Window.partitionBy("doc_id").orderBy("start_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("opens", F.coalesce((F.col("start_word") > reached).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("opens").over(order))
            .groupBy("doc_id", "passage").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
                                              F.min("other_id").alias("other_id")).drop("passage"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that repeat across ``documents``."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
