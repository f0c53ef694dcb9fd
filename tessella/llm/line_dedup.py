"""Removal of lines that many documents share, on an index that grows and shrinks.

The index knows every long line by a 128-bit hash. Its exact part is a table of
references (which document holds which line) and one of reference counts. In
front of the counts stand cuckoo filters, one set per shard of the hash space:
a line that a shard's filters don't know is new and is appended without
looking at the stored counts, and only the others are merged with them.
Deleting a document lowers its counts and clears the filters of lines nobody
holds any more, so adding and deleting the same documents leaves no trace.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.cuckoo import CuckooFilter
from tessella.llm.words import chunks
from tessella.session import materialize, table_path

MIN_CHARS, MIN_DOCS = 20, 3
SHARD_LINES = 200_000
_BLANK = b" \t\n\x0b\x0c\r"
_COUNTS = "shard int, key binary, n_docs long, last_doc long"


@dataclass(frozen=True)
class LineIndex:
    """``references`` (shard, key, doc_id), ``counts`` (shard, key, n_docs, last_doc, held_in), ``filters`` (shard, tables).

    ``held_in`` is the place, among its shard's filters, of the one that holds the line.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    mark_bits: int
    empty: bool = False


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without blank ends and with A-Z lower-cased; None if it is shorter than ``min_chars``."""
    line = line.strip(_BLANK).lower()
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode()) < min_chars):
        return None
    return blake2b(line, digest_size=16).digest()


def _references(batches, min_chars: int):
    for batch in batches:
        for first, part in chunks(batch.column("text")):
            ids, keys = [], []
            for row, text in enumerate(part.cast(pa.binary()).to_pylist(), first):
                found = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                ids += [row] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(ids, pa.int64())),
                                              pa.array(keys, pa.binary())], ["doc_id", "key"])


def _hashes(lines: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(lines.column("key").to_pylist()), np.uint64)[::2]


def _filters(stored: pa.Table, bits: int) -> list[CuckooFilter]:
    return [CuckooFilter.load(t, bits) for row in stored.column("tables").to_pylist() for t in row]


def _probe(lines: pa.Table, stored: pa.Table, bits: int) -> pa.Table:
    """Mark the lines of a shard that its filters may know."""
    keys = _hashes(lines)
    known = np.zeros(len(keys), bool)
    for table in _filters(stored, bits):
        known |= table.contains(keys)
    return lines.append_column("known", pa.array(known))


def _insert(lines: pa.Table, stored: pa.Table, bits: int) -> pa.Table:
    """Put a shard's new lines into its last filter, or a new one, and add one row with the shard's filters."""
    tables, keys = _filters(stored, bits), _hashes(lines)
    if tables and tables[-1].room() >= len(keys):
        before = tables[-1].dump()
        done = tables[-1].insert(keys)
        if not done:
            tables[-1] = CuckooFilter.load(before, bits)
    else:
        done = not len(keys)
    size = 2 * len(keys)
    while not done:
        table = CuckooFilter.sized(size, bits)
        if done := table.insert(keys):
            tables.append(table)
        size *= 2
    rows = lines.append_column("held_in", pa.array(np.full(len(keys), len(tables) - 1, np.int32)))
    rows = rows.append_column("tables", pa.nulls(len(keys), pa.list_(pa.binary())))
    shard = (lines if len(lines) else stored).column("shard")[0].as_py()
    last = pa.table([pa.array([v], rows.schema.field(n).type) for n, v in zip(
        rows.schema.names, (shard, None, None, None, None, [t.dump() for t in tables]))], schema=rows.schema)
    return pa.concat_tables([rows, last])


def _remove(lines: pa.Table, stored: pa.Table, bits: int) -> pa.Table:
    tables = _filters(stored, bits)
    if len(lines):
        keys, places = _hashes(lines), lines.column("held_in").to_numpy()
        for place, table in enumerate(tables):
            table.remove(keys[places == place])
    return pa.table({"shard": stored.column("shard"), "tables": pa.array([[t.dump() for t in tables]] * len(stored), pa.list_(pa.binary()))})


def _tagged(docs: DataFrame, min_chars: int, shards: int) -> DataFrame:
    """One row per document and distinct long line."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(lambda batches: _references(batches, min_chars), "doc_id long, key binary")
            .select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "key", "doc_id"))


def new_index(spark: SparkSession, shards: int, min_chars: int = MIN_CHARS, mark_bits: int = 16) -> LineIndex:
    """An index without documents. A shard should hold some 200,000 distinct lines.

    Fewer ``mark_bits`` (of 16) make the filters claim more new lines as known, which costs time but never changes a count.
    """
    columns = {"shard": "int", "key": "binary", "doc_id": "long", "n_docs": "long", "last_doc": "long", "held_in": "int", "tables": "array<binary>"}
    nothing = spark.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in columns.items()))
    return LineIndex(nothing.select("shard", "key", "doc_id"), nothing.select("shard", "key", "n_docs", "last_doc", "held_in"),
                     nothing.select("shard", "tables"), shards, min_chars, mark_bits, True)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with ``docs`` (``doc_id``, ``text``) added; their ids must be new to it."""
    bits = index.mark_bits
    added = materialize(_tagged(docs, index.min_chars, index.shards), "line-references")
    new = added.groupBy("shard", "key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    held = index.counts
    if not index.empty:
        probed = materialize(new.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(
            lambda lines, stored: _probe(lines, stored, bits), f"{_COUNTS}, known boolean"), "line-counts")
        # A filter may claim a line that it doesn't hold; the counts tell, and such a line is as new as the others.
        matched = materialize(probed.where("known").join(
            held.select("key", F.col("n_docs").alias("n"), F.col("last_doc").alias("last"), "held_in"), "key", "left"), "known-lines")
        grown = matched.where("held_in is not null").select(
            "shard", "key", (F.col("n_docs") + F.col("n")).alias("n_docs"), F.greatest("last_doc", "last").alias("last_doc"), "held_in")
        held = held.join(grown.select("key"), "key", "left_anti").select(grown.columns).union(grown)
        new = probed.where("not known").drop("known").union(matched.where("held_in is null").select("shard", "key", "n_docs", "last_doc"))
    inserted = materialize(new.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(
        lambda lines, stored: _insert(lines, stored, bits), f"{_COUNTS}, held_in int, tables array<binary>"), "line-counts")
    return LineIndex(index.references.unionByName(added), held.union(inserted.where("tables is null").drop("tables")),
                     inserted.where("tables is not null").select("shard", "tables"), index.shards, index.min_chars, bits)


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents named in ``ids`` (``doc_id``); unknown ids are ignored."""
    bits = index.mark_bits
    gone = ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    left = materialize(index.references.join(gone, "doc_id", "left_anti").select("shard", "key", "doc_id"), "line-references")
    touched = materialize(index.references.join(gone, "doc_id").select("key").distinct()
                          .join(index.counts.select("shard", "key", "held_in"), "key"), "touched-lines")
    recounted = (left.select("key", "doc_id").join(touched, "key").groupBy("shard", "key", "held_in")
                 .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
    counts = materialize(index.counts.join(touched.select("key"), "key", "left_anti").unionByName(recounted), "line-counts")
    lost = touched.join(counts.select("key"), "key", "left_anti").select("shard", "key", "held_in")
    filters = materialize(lost.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(
        lambda lines, stored: _remove(lines, stored, bits), "shard int, tables array<binary>"), "line-filters")
    return LineIndex(left, counts.select("shard", "key", "n_docs", "last_doc", "held_in"), filters, index.shards, index.min_chars, bits)


def _strip(texts: pa.Array, drops: pa.Array, min_chars: int) -> pa.Array:
    """Texts without the lines whose keys are in ``drops``, and how many lines went."""
    out = []
    for first, part in chunks(texts):
        kept, dropped = [], []
        for text, drop in zip(part.cast(pa.binary()).to_pylist(), drops.slice(first, len(part)).to_pylist()):
            lines = (text or b"").split(b"\n")
            gone = set(drop or ())
            left = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
            dropped.append(len(lines) - len(left))
            kept.append(b"\n".join(left))
        out.append(pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())], ["text", "n_dropped"]))
    return pa.concat_arrays(out) if out else pa.array([], pa.struct([("text", pa.string()), ("n_dropped", pa.int64())]))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS) -> DataFrame:
    """Remove from each text the lines that at least ``min_docs`` documents of the index hold.

    The document with the largest ``doc_id`` among the holders keeps them. All
    columns of ``docs`` stay, as ``row``; ``stripped`` has the new ``text``,
    ``n_lines`` (before) and ``n_dropped``. A null text is one empty line; lines
    under the index's length limit always stay.
    """
    repeated = index.counts.where(F.col("n_docs") >= min_docs).select("key", "last_doc")
    drops = (index.references.join(repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
             .groupBy("doc_id").agg(F.collect_set("key").alias("drop")))
    min_chars = index.min_chars
    strip = F.arrow_udf(lambda texts, keys: _strip(texts, keys, min_chars), "text string, n_dropped long")
    text = F.col("row.text").cast("string")
    # Only texts that lose lines are sent to Python.
    rows = (docs.select(F.struct("*").alias("row"))
            .join(drops.hint("merge"), F.col("row.doc_id").cast("long").eqNullSafe(drops["doc_id"]), "left")
            .withColumn("changed", strip(F.when(F.col("drop").isNotNull(), text), F.col("drop"))))
    whole = F.coalesce(text, F.lit(""))
    return rows.select("row", F.struct(
        F.when(F.col("drop").isNull(), whole).otherwise(F.col("changed.text")).alias("text"),
        (F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.col("changed.n_dropped")).alias("n_dropped")).alias("stripped"))


def index_documents(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = 2) -> LineIndex:
    """An index of ``docs`` with as many shards as their lines need, filled in ``batches`` so that each insertion is smaller."""
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0]
    index = new_index(docs.sparkSession, max(1, math.ceil((lines or 0) / SHARD_LINES)), min_chars)
    for batch in range(batches):
        index = add_documents(index, docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    return index


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line dedup leaves of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs, index_documents(docs)).select(
        "row.doc_id", "stripped.n_lines", "stripped.n_dropped", F.sha2("stripped.text", 256).alias("kept_sha256"))
