"""Archives of register workbooks published as one table per kind of workbook and sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions.text import slug
from tessella.operators.cells import row_images
from tessella.operators.joins import bounded_broadcast
from tessella.plans.sheets import IMAGE_BANNERS
from tessella.session import intermediates, materialize, scratch_location
from tessella.sources.workbooks import decode_files, keyword_tag

# Keywords in a workbook's path and the kind of workbook they stand for; the first that occurs counts.
WORKBOOK_KINDS = {"Cuadro": "area", "Tab": "rank", "20": "year"}


def publish_register_tables(archives: DataFrame, kinds: dict[str, str] = WORKBOOK_KINDS, target: str | None = None) -> DataFrame:
    """Publish the workbooks inside ``archives`` (``path``, ``content``) and return a row per table.

    Each archive member is tagged by its path, and its sheets go to the tables
    ``<tag>_<sheet name>``: folders ``table_name=...`` of ``<target>/tables``, where sheets of the same
    table are stacked. Rows keep archive, workbook, sheet and row position beside
    their cells, all of them text. ``<target>/provenance`` names every table's source
    workbooks with the SHA-256 of their archive. Workbooks without a keyword are left out.
    """
    spark = archives.sparkSession
    target = target or scratch_location(spark, "register_tables")
    with intermediates(spark):
        cells = materialize(decode_files(archives).withColumn("tag", keyword_tag("member", kinds)).where("tag is not null"), "register_cells")
        # Slugs need Python, so they are made once per sheet name.
        names = bounded_broadcast(cells.select("sheet").distinct().withColumn("name", slug("sheet", before_digit="")))
        rows = row_images(cells, IMAGE_BANNERS).withColumn("tag", keyword_tag("member", kinds)).join(names, "sheet")
        (rows.select(F.concat_ws("_", "tag", "name").alias("table_name"), "tag", F.col("file").alias("archive"), F.col("member").alias("workbook"),
                     "sheet", "row_index", "cells")
         .hint("rebalance", "table_name").write.partitionBy("table_name").parquet(f"{target}/tables"))
    tables = spark.read.option("basePath", f"{target}/tables").parquet(f"{target}/tables").withColumn("table_name", F.col("table_name").cast("string"))
    hashes = archives.select(F.regexp_extract("path", "[^/]+$", 0).alias("archive"), F.sha2("content", 256).alias("archive_sha256"))
    (tables.select("table_name", "archive", "workbook").distinct().join(hashes, "archive")
     .write.parquet(f"{target}/provenance"))
    return tables.groupBy("table_name").agg(
        F.min("tag").alias("tag"), F.count_distinct("archive", "workbook", "sheet").alias("n_sheets"), F.count("*").alias("n_rows"),
        F.max(F.size("cells")).alias("n_columns"))
