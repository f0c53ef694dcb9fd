"""From raw documents to a training mix: five stages, each reading what the one before stored.

Every stage takes ``(spark, docs, data_dir)``. All but the last return rows with
the columns of ``docs``; the last returns the blocks of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.decontamination import benchmark_overlaps
from tessella.llm.language_id import fit_language_models, identify_languages
from tessella.llm.line_dedup import drop_repeated_lines, index_documents
from tessella.llm.mixing import mixed_blocks
from tessella.llm.near_duplicates import judged_texts
from tessella.session import scratch_location, table_path


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the labelled languages, texts without letters among them; fill missing ``lang``."""
    rated = identify_languages(docs, fit_language_models(docs)).where("language.accepted")
    return rated.select(*(F.coalesce("row.lang", "language.name").alias(c) if c == "lang" else F.col("row")[c].alias(c)
                          for c in docs.columns))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that three or more documents share out of all but one of them."""
    stripped = drop_repeated_lines(docs, index_documents(docs))
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("stripped.text")), "n_chars": F.length("stripped.text")}
    return stripped.select(*(new[c].cast(kind).alias(c) if c in new else F.col("row")[c].alias(c) for c, kind in docs.dtypes))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group (five-word shingles, similarity 0.8)."""
    gone = judged_texts(docs).where("not kept").select(F.col("doc_id").alias("gone"), "text_hash").distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone"]) & (F.xxhash64(docs["text"]) == gone["text_hash"]), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    # The text alone decides, so its hash stands for the id, which may be null or repeated.
    leaks = benchmark_overlaps(docs.select(F.xxhash64("text").alias("doc_id"), "text"),
                               spark.read.parquet(table_path(data_dir, "benchmark")))
    gone = leaks.select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, F.xxhash64(docs["text"]) == gone["gone"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: a row per block, with its shard, slot, source, documents and text."""
    return mixed_blocks(docs)


STAGES = [
    ("language identification", keep_languages),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read back."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        path = scratch_location(spark, stage.__name__)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
