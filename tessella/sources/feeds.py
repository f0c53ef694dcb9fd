"""Text feeds: headed CSV files tagged by their folder, JSON-lines files with
line positions, and saved series responses (JSON arrays of points)."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import file_system


def list_children(spark: SparkSession, path: str, directories: bool = True) -> list[str]:
    """Names of the folders (or files) directly under ``path``; metadata only."""
    fs, hpath = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if bool(s.isDirectory()) == directories and not s.getPath().getName().startswith(("_", ".")))


def read_tagged_csv(spark: SparkSession, root: str, tag_pattern: str, tag_names: list[str]) -> dict[str, DataFrame]:
    """Read every folder of headed UTF-8 CSV files under ``root``, one frame per folder.

    Folder names are matched against ``tag_pattern``; its groups become the
    ``tag_names`` columns. Each folder is read with its own header, so files
    whose columns differ are never forced into one positional schema. A byte
    order mark is dropped by the reader and empty fields are NULL.
    """
    out = {}
    rx = re.compile(tag_pattern)
    for name in list_children(spark, root):
        m = rx.match(name)
        if not m:
            continue
        df = (spark.read.option("header", True).option("encoding", "UTF-8").csv(f"{root}/{name}")
              .withColumn("source_file", F.col("_metadata.file_name")))
        for tag, value in zip(tag_names, m.groups()):
            df = df.withColumn(tag, F.lit(value))
        out[name] = df
    return out


def unpivot_measures(df: DataFrame, ids: list[str], column_map: dict[str, str], flow: str = "flow",
                     value: str = "value") -> DataFrame:
    """Measure columns to ``(flow, value)`` rows. ``column_map`` maps a column-name
    prefix to a flow; an absent column still gives its rows with NULL values."""
    cols = {}
    for prefix, name in column_map.items():
        match = [c for c in df.columns if c.startswith(prefix)]
        cols[name] = F.col(f"`{match[0]}`").try_cast("double") if match else F.lit(None).cast("double")
    wide = df.select(*ids, *[c.alias(n) for n, c in cols.items()])
    return wide.unpivot(ids, list(cols), flow, value)


def split_lines(files: DataFrame, text: str = "value") -> DataFrame:
    """``(record_id, source_file, line_no, line)`` from whole-file texts with a ``source_file`` column.

    For small texts already held whole (one row per file); large files should
    go through :func:`read_jsonl_lines`, which never holds a file whole.
    """
    parts = files.select("source_file", F.split(F.col(text), r"\r\n|\r|\n").alias("_parts"))
    lines = parts.select("source_file", F.size("_parts").alias("_n"), F.posexplode("_parts").alias("_pos", "line"))
    # A final newline ends the last line; it does not open an empty one.
    lines = lines.where(~((F.col("line") == "") & (F.col("_pos") == F.col("_n") - 1)))
    lines = lines.withColumn("line_no", (F.col("_pos") + 1).cast("long"))
    return lines.select(F.xxhash64("source_file", "line_no").alias("record_id"), "source_file", "line_no", "line")


def text_lines(df: DataFrame) -> DataFrame:
    """Lines of Spark's line-based text source with what numbering them needs.

    ``df`` is a batch or stream read by the ``text`` source; each row keeps
    its file, the start of its file split and the split's line text.
    """
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("_block"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``(record_id, source_file, line_no, line)`` with exact 1-based line numbers per file.

    Files are read in splits by many tasks, so no file is ever held whole. The
    lines are stored once with the id that ``monotonically_increasing_id`` gives
    them in their split; a line's place is its id minus the split's smallest
    one, plus the lines of earlier splits of its file. Reading the files a
    second time could split them differently, so everything comes from the
    stored table.
    """
    from pyspark.sql.window import Window

    from tessella.operators.joins import bounded_broadcast
    from tessella.session import materialize
    ided = materialize(lines.withColumn("_id", F.monotonically_increasing_id()), "tagged_lines")
    splits = ided.groupBy("_path", "_block").agg(F.min("_id").alias("_id0"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_id0", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    out = ided.join(bounded_broadcast(offsets), ["_path", "_block"], "inner")
    line_no = (F.col("_before") + F.col("_id") - F.col("_id0") + 1).cast("long")
    return out.select(F.xxhash64("source_file", line_no).alias("record_id"), "source_file", line_no.alias("line_no"), "line")


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, source_file, line_no, line)`` for every line of every JSON-lines file.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; a final line break opens no empty
    line. ``record_id`` is a 64-bit hash of file and line number.
    """
    return number_lines(text_lines(spark.read.text(path)))


class EmptyResponseError(RuntimeError):
    """Saved responses without a single point; names their files."""


def read_saved_series(spark: SparkSession, path: str, names: DataFrame | None = None) -> DataFrame:
    """Saved series responses (one JSON array of ``{data, valor}`` per file) as points.

    A file, or the folder that holds it alone, is named ``<series code>_<capture
    date>``; without a date the file's modification date counts. ``names``
    (``series_code, series_name``) adds the series attributes. A file that gives no
    point fails the job at once: all files are listed, without opening them,
    and matched with those that gave rows.
    """
    from tessella.operators.joins import bounded_broadcast
    name = r"([0-9]+)(?:_([0-9]{4}-[0-9]{2}-[0-9]{2}))?[^/]*(?:/part-[^/]*)?$"
    raw = spark.read.option("multiLine", True).schema("data string, valor string").json(path).where("data is not null")
    file = F.col("_metadata.file_path")
    pts = raw.select(F.regexp_extract(file, name, 1).cast("long").alias("series_code"),
                     F.regexp_replace(file, r"^.*/(?=[^/]+(/part-[^/]*)?$)", "").alias("source_file"),
                     F.coalesce(F.try_to_date(F.nullif(F.regexp_extract(file, name, 2), F.lit(""))),
                                F.to_date(F.col("_metadata.file_modification_time"))).alias("captured_on"), "data", "valor")
    listed = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file"))
    empty = listed.join(raw.select(file.alias("file")).distinct(), "file", "left_anti").limit(20).collect()
    if empty:
        raise EmptyResponseError("saved responses without points: " + ", ".join(sorted(r["file"] for r in empty)))
    if names is not None:
        pts = pts.join(bounded_broadcast(names.select("series_code", "series_name")), "series_code", "left")
    return pts


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
