"""Provenance records of published tables.

A record names each source file with its SHA-256 (NULL when the source is
absent), a fingerprint of the output rows, the row count, the columns, the
year coverage and the declared grain. Hashes are computed on the executors;
only the one-row record reaches storage. Records live beside the table, never
inside its folder, so readers of the table never see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.sinks.parquet import path_exists


def source_hashes(spark, paths: list[str]) -> DataFrame:
    """``(source, file, sha256)`` for every file under each source path; NULL hash if absent.

    Files are read whole by ``binaryFile``, one file per row, so hashing runs in
    parallel across files.
    """
    parts = []
    for p in paths:
        if path_exists(spark, p):
            files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
                     .select(F.lit(p).alias("source"), F.col("path").alias("file"),
                             F.sha2(F.col("content"), 256).alias("sha256")))
        else:
            files = spark.createDataFrame([(p, p, None)], "source string, file string, sha256 string")
        parts.append(files)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fingerprint(df: DataFrame):
    """Exact sum of a 64-bit hash of every row: independent of row order and partitioning.

    Hashing skips NULLs, so each column's NULL flag is hashed too.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    h = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    return F.coalesce(F.sum(h), F.lit(0)).cast("string")


RECORD_SCHEMA = ("table string, rows long, columns array<string>, first_year long, last_year long, "
                 "grain array<string>, output_hash string, sources array<struct<file:string,sha256:string>>")


def provenance_record(df: DataFrame, out_path: str, sources: list[str], grain: list[str],
                      year_column: str | None = None, table: str | None = None) -> DataFrame:
    """Build the record of ``df``, write it as JSON to ``out_path`` and return it read back.

    Two small aggregates run on the executors (table statistics and source
    hashes); their one-row results are combined on the driver.
    """
    spark = df.sparkSession
    years = ([F.min(year_column).cast("long"), F.max(year_column).cast("long")] if year_column
             else [F.lit(None).cast("long"), F.lit(None).cast("long")])
    stats = df.agg(F.count(F.lit(1)), *years, _fingerprint(df)).first()
    files = sorted((r["file"], r["sha256"]) for r in source_hashes(spark, sources).collect())
    row = (table or out_path, stats[0], list(df.columns), stats[1], stats[2], list(grain), stats[3], files)
    record = spark.createDataFrame([row], RECORD_SCHEMA).withColumn("written_at", F.current_timestamp())
    record.coalesce(1).write.mode("overwrite").json(out_path)
    return spark.read.schema(record.schema).json(out_path)
