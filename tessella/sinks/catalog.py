"""Publishing to the session's catalog: a table is replaced as a whole, or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessella.operators.quality import check_counts, require_passed
from tessella.session import scratch_location
from tessella.sinks.parquet import write_parquet


class NotReplaceableError(RuntimeError):
    """The catalog holds a table under this name whose files belong to the catalog."""


def publish_table(df: DataFrame, name: str, expected: DataFrame, by: list[str], order: list[str] | None = None) -> DataFrame:
    """Make ``df`` the catalog table ``name`` and return that table.

    The rows are written to a new folder in the shared location and read back. Only if every ``by`` group then has its number of rows in
    ``expected`` (``by`` and ``expected``) does the name point to the new folder; otherwise
    the job fails, naming the groups, and the table stays as it was. Files of
    earlier versions are kept, so running readers finish.
    """
    spark = df.sparkSession
    path = scratch_location(spark, name)
    write_parquet(df, path, order=order)
    stored = spark.read.parquet(path)
    require_passed(check_counts(stored, by, expected), f"row counts of {name}")
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise NotReplaceableError(f"{name} is a {kind} table")
        if spark.table(name).schema == stored.schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")    # only the name: an external table's files stay
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
