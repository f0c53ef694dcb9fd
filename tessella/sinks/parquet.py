"""Parquet writes with partition-level replacement.

Every write goes through Spark's commit protocol, so a lost executor or a
failed task never leaves a half-written partition visible. Partition
replacement uses dynamic overwrite: only the partitions present in the frame
are replaced, and an empty frame deletes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import file_system

# Upper bound on rows per output file, so that a hot partition is split.
MAX_RECORDS_PER_FILE = 5_000_000


def _writer(df: DataFrame, mode: str, codec: str, max_records: int):
    return (df.write.mode(mode).option("compression", codec)
            .option("maxRecordsPerFile", max_records)
            .option("partitionOverwriteMode", "dynamic"))


def write_parquet(df: DataFrame, path: str, order: list[str] | None = None, codec: str = "zstd",
                  mode: str = "errorifexists", max_records: int = MAX_RECORDS_PER_FILE) -> int:
    """Write one table (rows sorted within each file when ``order`` is given) and
    return the row count read back from storage."""
    out = df.sortWithinPartitions(*order) if order else df
    _writer(out, mode, codec, max_records).parquet(path)
    return df.sparkSession.read.parquet(path).count()


def write_partitioned(df: DataFrame, path: str, by: list[str], codec: str = "zstd",
                      mode: str = "overwrite", max_records: int = MAX_RECORDS_PER_FILE,
                      cluster: bool | str = False) -> None:
    """Write ``df`` split into ``by=value`` folders, replacing only those partitions.

    ``cluster=True`` first hashes rows to one task per partition value (right
    for small aggregated tables such as panels). ``cluster="balanced"``
    rebalances on the partition columns: rows of one value are gathered into
    few tasks, and adaptive execution splits a value that is too large for one
    task and merges small ones, so a hot year neither lands in a single task nor
    scatters into one small file per input task (right for large fact tables).
    With ``cluster=False`` every task writes its own rows, sorted by the
    partition columns. In every case ``maxRecordsPerFile`` bounds file size.
    """
    if cluster == "balanced":
        out = df.hint("rebalance", *by)
    elif cluster:
        out = df.repartition(*by)
    else:
        out = df
    out = out.sortWithinPartitions(*by)
    _writer(out, mode, codec, max_records).partitionBy(*by).parquet(path)


def committed_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` whose ``column=value`` folder exists under ``path``.

    Only folder names are listed (bounded metadata); no data file is read.
    """
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return set()
    prefix = f"{column}="
    out = set()
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(name[len(prefix):])
    return out


def _file_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files directly in a folder; none if it doesn't exist."""
    fs, hpath = file_system(spark, folder)
    return {s.getPath().getName() for s in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def unfinished_values(spark: SparkSession, targets: list[str], marker: str, column: str, candidates: list,
                      refresh: bool = False) -> list:
    """Candidates that are not finished. A value is finished only when the ``marker`` table says so and **every**
    target holds its partition; ``refresh`` treats all as unfinished."""
    if refresh or not path_exists(spark, marker):
        return sorted(candidates)
    done = {str(r[0]) for r in spark.read.parquet(marker).where("finished").select(column).collect()}
    for t in targets:
        done &= committed_partitions(spark, t, column)
    return sorted(v for v in candidates if str(v) not in done)


def mark_finished(spark: SparkSession, path: str, column: str, values: list, finished: bool = True) -> None:
    """Record in a marker table (one folder per value) whether ``values`` are finished."""
    if not values:
        return
    marks = spark.createDataFrame([(v,) for v in values], f"{column} {'int' if isinstance(values[0], int) else 'string'}")
    write_partitioned(marks.withColumn("finished", F.lit(finished)), path, [column], cluster=True)


def replace_partitions(df: DataFrame, path: str, by: list[str], values: list | None = None, **kw) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    ``values`` names the partitions (of a single column) that the write stands
    for: those without rows in ``df`` are replaced by an empty one.
    """
    # A partition without rows keeps its old files, which shows without computing ``df`` again.
    spark, folders = df.sparkSession, [f"{path}/{by[0]}={value}" for value in values or []]
    before = [_file_names(spark, folder) for folder in folders]
    write_partitioned(df, path, by, mode="overwrite", **kw)
    for folder, names in zip(folders, before):
        if _file_names(spark, folder) == names:
            spark.createDataFrame([], df.drop(*by).schema).write.mode("overwrite").parquet(folder)


def write_snapshot(df: DataFrame, root: str, as_of, column: str = "snapshot_date") -> DataFrame:
    """Store ``df`` as the dated version ``as_of`` under ``root`` and return it read back.

    Other dates stay readable and unchanged; publishing the same date again
    replaces only that date. A snapshot holds one date, so hashing on the date
    would put every row in one task; rebalancing lets adaptive execution split
    a large snapshot over tasks of advisory size.
    """
    dated = df.withColumn(column, F.lit(as_of).cast("date"))
    write_partitioned(dated, root, [column], cluster="balanced")
    spark = df.sparkSession
    return spark.read.parquet(root).where(F.col(column) == F.lit(as_of).cast("date"))
