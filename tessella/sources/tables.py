"""Parquet tables: filtered scans and year-partitioned layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators.filters import where_equal


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None,
                 where: dict | None = None) -> DataFrame:
    """Read a table with a projection and ANDed equality predicates.

    Names are quoted, so names with spaces, ``$`` or commas work and a name is
    never read as a text literal; both the predicates and the projection reach
    the Parquet scan.
    """
    df = where_equal(spark.read.parquet(path), where or {})
    return df.select(*[F.col(f"`{c}`") for c in columns]) if columns else df


def scan_partitioned(spark: SparkSession, root: str, column: str = "year", values: list | None = None) -> DataFrame:
    """Read a ``column=value`` folder layout as one table, keeping only ``values``.

    The filter on the partition column prunes whole folders before any file is opened.
    """
    df = spark.read.option("basePath", root).parquet(root)
    return df.where(F.col(column).isin(values)) if values is not None else df
