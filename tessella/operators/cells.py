"""Reshaping the cell table.

The cell table ``(file, member, sheet, sheet_index, row_index, col_index,
kind, num, text)`` has one row per non-empty spreadsheet cell with 1-based
indexes. A sheet is keyed by ``(file, member, sheet)`` where a NULL member
(a file that is not inside an archive) matches NULL. Layout logic becomes
joins, windows and aggregates over this one table, so one job handles any
number of workbooks; windows are partitioned by sheet, never global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.operators.joins import null_safe_join

SHEET_KEY = ["file", "member", "sheet"]
NUMERIC_KINDS = ["int", "float"]

# Sheet names of yearly tables and their coefficient-of-variation mirrors.
YEAR_SHEET = r"^([0-9]{4})( \(CV\))?$"


def is_numeric() -> Column:
    return F.col("kind").isin(NUMERIC_KINDS)


def numeric_value() -> Column:
    """The number of a numeric cell, NULL for text and other kinds."""
    return F.when(is_numeric(), F.col("num"))


def year_sheets(cells: DataFrame) -> DataFrame:
    """Cells of sheets named ``YYYY`` or ``YYYY (CV)`` with ``year`` and ``is_cv``."""
    y = cells.where(F.col("sheet").rlike(YEAR_SHEET))
    return y.withColumns({"year": F.regexp_extract("sheet", YEAR_SHEET, 1).cast("int"),
                          "is_cv": F.regexp_extract("sheet", YEAR_SHEET, 2) != ""})


def sheet_catalog(cells: DataFrame) -> DataFrame:
    """One row per sheet: index, year and CV flag from the name, last column, title, cell count."""
    named = F.regexp_extract("sheet", YEAR_SHEET, 1)
    first_row = F.when(F.col("row_index") == 1, F.struct(F.col("col_index"), F.col("text")))
    agg = cells.groupBy(*SHEET_KEY).agg(
        F.min("sheet_index").alias("sheet_index"), F.max("col_index").alias("last_col"),
        F.min(first_row)["text"].alias("title"), F.count(F.lit(1)).alias("n_cells"))
    return agg.select(*SHEET_KEY, "sheet_index",
                      F.when(named != "", named.cast("int")).alias("year"),
                      (F.regexp_extract("sheet", YEAR_SHEET, 2) != "").alias("is_cv"),
                      "last_col", "title", "n_cells")


def row_images(cells: DataFrame, skip_prefixes: list[str]) -> DataFrame:
    """One row per non-empty sheet row as a positional list of texts (``cells``).

    The list has the sheet's width; rows whose leftmost cell is a string
    starting (after leading spaces) with a banner prefix are dropped.
    """
    rows = cells.groupBy(*SHEET_KEY, "row_index").agg(
        F.map_from_entries(F.collect_list(F.struct("col_index", "text"))).alias("_m"),
        F.min(F.struct("col_index", "kind", "text")).alias("_first"), F.max("col_index").alias("_row_width"))
    # The sheet width comes from the per-row widths (one small row per sheet), so
    # no task ever holds all cells of a large sheet.
    widths = rows.groupBy(*SHEET_KEY).agg(F.max("_row_width").alias("_width"))
    rows = null_safe_join(rows, widths, SHEET_KEY, "inner")
    lead = F.ltrim(F.col("_first.text"))
    banner = F.lit(False)
    for p in skip_prefixes:
        banner = banner | lead.startswith(p)
    banner = (F.col("_first.kind") == "string") & banner
    image = F.transform(F.sequence(F.lit(1), F.col("_width")), lambda i: F.element_at(F.col("_m"), i))
    return rows.where(~banner).select(*SHEET_KEY, "row_index", image.alias("cells"))


def label_rows(cells: DataFrame, skip_prefixes: list[str]) -> DataFrame:
    """Rows whose column-1 cell is non-blank text not starting with a banner prefix."""
    c1 = cells.where((F.col("col_index") == 1) & (F.col("kind") == "string"))
    t = F.trim(F.col("text"))
    bad = F.lit(False)
    for p in skip_prefixes:
        bad = bad | t.startswith(p)
    return c1.where((t != "") & ~bad).select(*SHEET_KEY, "row_index", F.col("text").alias("row_label"))


def detect_year_header(cells: DataFrame, max_row: int = 11, min_years: int = 3, default_row: int = 4,
                       first_year: int = 2000, last_year: int = 2035, from_col: int = 2) -> DataFrame:
    """Each sheet's year header row, its years and their columns, and the caption above."""
    in_range = (is_numeric() & (F.col("col_index") >= from_col)
                & F.col("num").between(first_year, last_year))
    yc = cells.where(in_range)
    rows = (yc.where(F.col("row_index") <= max_row).groupBy(*SHEET_KEY, "row_index")
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_years)
            .groupBy(*SHEET_KEY).agg(F.min("row_index").alias("_found")))
    sheets = cells.select(*SHEET_KEY).distinct()
    hdr = null_safe_join(sheets, rows, SHEET_KEY, "left").select(
        *SHEET_KEY, F.coalesce("_found", F.lit(default_row)).alias("header_row"),
        F.col("_found").isNotNull().alias("detected"))
    years = (null_safe_join(yc, hdr, SHEET_KEY, "inner").where(F.col("row_index") == F.col("header_row"))
             .groupBy(*SHEET_KEY).agg(F.array_sort(F.collect_list(
                 F.struct(F.col("col_index"), F.col("num").cast("int").alias("y")))).alias("_yc")))
    above = (null_safe_join(cells.where(F.col("col_index") == from_col), hdr, SHEET_KEY, "inner")
             .where(F.col("row_index") == F.col("header_row") - 1)
             .select(*SHEET_KEY, F.col("text").alias("caption")))
    out = null_safe_join(null_safe_join(hdr, years, SHEET_KEY, "left"), above, SHEET_KEY, "left")
    yc_col = F.coalesce(F.col("_yc"), F.array().cast("array<struct<col_index:int,y:int>>"))
    return out.select(*SHEET_KEY, "header_row", "detected",
                      F.transform(yc_col, lambda s: s["y"]).alias("years"),
                      F.transform(yc_col, lambda s: s["col_index"]).alias("columns"), "caption")


def cells_at(cells: DataFrame, wanted: DataFrame, keys: list[str], row: str = "row_index",
             col: str = "col_index") -> DataFrame:
    """Left-join ``wanted`` addresses (``keys`` + row + column) to the cells found there.

    Blank cells are absent from the table, so every wanted address keeps its
    row with NULL cell columns.
    """
    c = cells.select(*keys, F.col("row_index").alias(row), F.col("col_index").alias(col), "kind", "num", "text")
    return null_safe_join(wanted, c, [*keys, row, col], "left")


def extract_range(cells: DataFrame, first_row: int, last_row: int, key_col: int, columns: dict[str, int],
                  total_row: int | None = None) -> DataFrame:
    """Named measures from fixed columns of rows whose key cell is an integer.

    ``columns`` maps a measure name to its column. With ``total_row`` that row
    is added with a NULL key.
    """
    rows = cells.where(F.col("row_index").between(first_row, last_row) | (F.col("row_index") == F.lit(total_row)))
    aggs = [F.max(F.when((F.col("col_index") == key_col) & (F.col("kind") == "int"), F.col("num"))).alias("_key")]
    aggs += [F.max(F.when((F.col("col_index") == c) & is_numeric(), F.col("num"))).alias(n)
             for n, c in columns.items()]
    per = rows.groupBy(*SHEET_KEY, "row_index").agg(*aggs)
    body = per.where(F.col("row_index").between(first_row, last_row) & F.col("_key").isNotNull())
    body = body.withColumn("key", F.col("_key").cast("long"))
    out = body
    if total_row is not None:
        tot = per.where(F.col("row_index") == total_row).withColumn("key", F.lit(None).cast("long"))
        out = out.unionByName(tot)
    return out.withColumn("is_total", F.col("key").isNull()).drop("_key")


def extract_record(cells: DataFrame, addresses: dict[str, tuple[int, int]]) -> DataFrame:
    """One record per sheet from named ``(row, column)`` addresses (text values; blank -> NULL)."""
    aggs = [F.max(F.when((F.col("row_index") == r) & (F.col("col_index") == c), F.col("text"))).alias(n)
            for n, (r, c) in addresses.items()]
    return cells.groupBy(*SHEET_KEY).agg(*aggs)


def unpivot_flow_rows(cells: DataFrame, header_row: int, label_prefixes: dict[str, str], product_cell: tuple[int, int],
                      period_suffixes: dict[str, str] | None = None, first_col: int = 2) -> DataFrame:
    """Flow rows found by label prefix, one output row per header year.

    In each sheet, the year labels of ``header_row`` (from ``first_col``) give
    the columns; rows below whose lower-cased column-1 label starts with a
    prefix of ``label_prefixes`` (prefix -> flow) are flow rows. The verbatim
    label and the product name in ``product_cell`` are kept. A blank value
    cell still gives its row.
    """
    from tessella.functions.periods import period_label
    hdr = cells.where((F.col("row_index") == header_row) & (F.col("col_index") >= first_col))
    hdr = hdr.select(*SHEET_KEY, "col_index", period_label("text", period_suffixes).alias("p")).where(
        F.col("p.year").isNotNull()).select(*SHEET_KEY, "col_index", F.col("p.year").alias("year"),
                                             F.col("p.status").alias("status"))
    label = F.lower(F.trim(F.col("text")))
    flow = F.lit(None).cast("string")
    for prefix, name in label_prefixes.items():
        flow = F.when(label.startswith(prefix.lower()), F.lit(name)).otherwise(flow)
    rows = cells.where((F.col("col_index") == 1) & (F.col("row_index") > header_row) & (F.col("kind") == "string"))
    rows = rows.select(*SHEET_KEY, "row_index", F.col("text").alias("label"), flow.alias("flow")).where(
        F.col("flow").isNotNull())
    product = cells.where((F.col("row_index") == product_cell[0]) & (F.col("col_index") == product_cell[1])).select(
        *SHEET_KEY, F.trim("text").alias("product"))
    grid = null_safe_join(rows, hdr, SHEET_KEY, "inner")
    vals = cells.select(*SHEET_KEY, "row_index", "col_index", numeric_value().alias("value"))
    out = null_safe_join(grid, vals, [*SHEET_KEY, "row_index", "col_index"], "left")
    return null_safe_join(out, product, SHEET_KEY, "left")


def value_grade_pairs(cells: DataFrame, first_row: int, value_cols: list[int] | None = None) -> DataFrame:
    """Each value cell beside the grade written in the next column (``col + 1``).

    Rows start at ``first_row``; the label is column 1. Values stand in
    ``value_cols``, or in any later column. A value cell that is text (such as
    ``-``) gives a NULL value with its grade.
    """
    labels = cells.where(F.col("col_index") == 1).select(*SHEET_KEY, "row_index", F.col("text").alias("label"))
    in_column = F.col("col_index") > 1 if value_cols is None else F.col("col_index").isin(value_cols)
    v = cells.where((F.col("row_index") >= first_row) & in_column).select(
        *SHEET_KEY, "row_index", "col_index", numeric_value().alias("value"), F.col("text").alias("value_text"))
    g = cells.select(*SHEET_KEY, "row_index", (F.col("col_index") - 1).alias("col_index"),
                     F.trim("text").alias("grade"))
    out = null_safe_join(v, g, [*SHEET_KEY, "row_index", "col_index"], "left")
    return null_safe_join(out, labels, [*SHEET_KEY, "row_index"], "left")
