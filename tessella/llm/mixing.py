"""Mixing sources to target weights, in blocks of equal length.

The words of each source form one stream, cut into blocks. The mix is a row of
output shards with a fixed number of slots. Which sources a shard's slots go to
is a multinomial draw, taken without replacement so that every source gets
exactly its share over all shards; a source's slots run through its blocks in a
pseudorandom order, a new one for each time round. Everything is a function of
hashes, so a rerun gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.session import materialize, table_path

BLOCK_WORDS = 64
SHARD_SLOTS = 1024
MOST_REPEATS = 3
_WORD = r"[^\x20\x09-\x0D]+"
_RUN_DOCS = 10_000   # documents whose place in their source's stream one task works out
_CELLS, _ROUNDS = 1024, 16


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of ``0 .. size - 1``, one for each ``key``.

    Every round pairs each index with its mirror around a random point and
    swaps all pairs for which a hash says so, which keeps the map one-to-one
    for any size.
    """
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, r), size) - x, size)
        return F.when(F.xxhash64(*key, r, F.greatest(x, mirror)) % 2 == 0, mirror).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``number``, ``weight`` and ``target`` to one row per ``source`` with its ``source_size``.

    Sources weigh 1, 2, 3, 1, ... in code point order, null last. Targets add up
    to all words; none is above ``most_repeats`` times its source, and what is cut
    off there goes to the others by weight.
    """
    everything = Window.partitionBy()
    sizes = (sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long"))
             .withColumn("weight", (F.col("number") - 1) % 3 + 1).withColumn("most", most_repeats * F.col("source_size")))
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("most") * rest <= F.col("weight") * (F.sum("source_size").over(everything) - before)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    left = F.sum(F.col("source_size") - F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    return (sizes.withColumn("full", full)
            .withColumn("target", F.when(F.col("full"), F.col("most").cast("double"))
                        .otherwise(F.try_divide(left * F.col("weight"), open_weight)))
            .select("source", "source_size", "number", "weight", "target"))


class Mix:
    """The plan of a mix: ``sources``, ``documents`` with their place in a stream, and ``slots`` with their block."""

    def __init__(self, docs: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                 most_repeats: int = MOST_REPEATS):
        self.block_words = block_words
        sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
                            F.xxhash64("text").alias("text_hash"))
        sized = materialize(sized, "document-sizes")
        targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), most_repeats)
        blocks = F.ceil(F.col("source_size") / block_words).cast("long")
        slots = F.when(blocks > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long")
        until = F.sum("slots").over(Window.orderBy("number"))
        self.sources = materialize(targets.withColumn("blocks", blocks).withColumn("slots", slots)
                                   .withColumn("until", until).withColumn("first_slot", F.col("until") - F.col("slots")), "sources")
        total = self.sources.agg(F.coalesce(F.max("until"), F.lit(0))).first()[0]

        runs = max(1, math.ceil(sized.count() / _RUN_DOCS))
        numbered = self.sources.select(F.col("source").alias("s"), "number")
        placed = (sized.join(numbered, F.col("source").eqNullSafe(F.col("s")))
                  .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs))))
        inside = Window.partitionBy("number", "run").orderBy("doc_id", "text_hash", "size")
        starts = (placed.groupBy("number", "run").agg(F.sum("size").alias("words"))
                  .withColumn("start", F.sum("words").over(Window.partitionBy("number").orderBy("run")) - F.col("words")))
        self.documents = (
            placed.withColumn("row", F.row_number().over(inside)).withColumn("sum", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .join(starts.select("number", "run", "start"), ["number", "run"])
            .select("doc_id", "text_hash", "size", "number", "run", "row", (F.col("start") + F.col("sum") - F.col("size")).alias("start")))

        # A slot's draw falls into the stretch of one source; equal cells of the number line make that an equality join.
        cell = max(1, math.ceil(total / _CELLS))
        stretches = self.sources.where("slots > 0").select(
            "number", "blocks", "first_slot", "until",
            F.explode(F.sequence(F.floor(F.col("first_slot") / cell), F.floor((F.col("until") - 1) / cell))).alias("cell"))
        draw = docs.sparkSession.range(total).select(
            F.floor(F.col("id") / shard_slots).alias("shard"), (F.col("id") % shard_slots).alias("slot"),
            permuted(F.col("id"), F.lit(max(1, total)), F.lit("draw")).alias("drawn")).withColumn("cell", F.floor(F.col("drawn") / cell))
        at = F.col("drawn") - F.col("first_slot")
        self.slots = (draw.join(stretches, "cell").where("drawn >= first_slot and drawn < until")
                      .select("shard", "slot", "number", permuted(at % F.col("blocks"), F.col("blocks"), F.col("number"),
                                                                   F.floor(at / F.col("blocks"))).alias("block")))

    def pieces(self, documents: DataFrame) -> DataFrame:
        """A row per document and block it reaches into (one with a null ``block`` for documents without words)."""
        n = self.block_words
        first, last = F.floor(F.col("start") / n), F.floor((F.col("start") + F.col("size") - 1) / n)
        spread = documents.select("*", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))).alias("block"))
        begin = F.greatest(F.col("start"), F.col("block") * n)
        return (spread.withColumn("from", begin - F.col("start"))
                .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * n) - begin))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How much of each document of ``docs`` (``doc_id``, ``source``, ``text``) the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (both of its source) and ``taken`` (words in the mix, repeats
    counted). A null text has no words; null is a source like any other.
    """
    mix = Mix(docs, **options)
    times = mix.slots.groupBy("number", "block").agg(F.count("*").alias("times"))
    return (mix.pieces(mix.documents.drop("text_hash")).join(times, ["number", "block"], "left")
            .groupBy("number", "run", "row").agg(F.first("doc_id").alias("doc_id"), F.first("size").alias("size"),
                                                 F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"))
            .join(mix.sources, "number").select("doc_id", "size", "source_size", "target", "taken"))


def mixed_blocks(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row per slot with ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text``.

    A block's text is the words of its documents with the white space that followed them.
    """
    mix = Mix(docs, **options)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text").dropDuplicates(["id", "hash"])
    words = F.regexp_extract_all("text", F.lit(_WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    found = (mix.documents.where("size > 0").join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
             .withColumn("all_words", words))
    first = F.floor(F.col("start") / mix.block_words)
    cut = F.transform(F.sequence(first, F.floor((F.col("start") + F.col("size") - 1) / mix.block_words)), lambda b: F.struct(
        b.alias("block"), F.array_join(F.slice(
            "all_words", (F.greatest(F.col("start"), b * mix.block_words) - F.col("start") + 1).cast("int"),
            (F.least(F.col("start") + F.col("size"), (b + 1) * mix.block_words) - F.greatest(F.col("start"), b * mix.block_words)).cast("int")),
            "").alias("text")))
    blocks = (found.select("number", "start", "doc_id", F.explode(cut).alias("cut"))
              .groupBy("number", F.col("cut.block").alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("start", "doc_id", F.col("cut.text").alias("text")))).alias("parts")))
    return (mix.slots.join(blocks, ["number", "block"]).join(mix.sources.select("number", "source"), "number")
            .select("shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", " ").alias("text")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return taken_words(spark.read.parquet(table_path(data_dir, "documents")))
