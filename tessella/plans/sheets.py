"""Spreadsheet layouts reshaped from the cell table.

Layouts handled here: indented regional account blocks (``Cuadro N`` sheets:
years in row 5, one block of columns per year, labels from row 10 indented by
level), yearly tables with mirrored coefficient-of-variation sheets
(``YYYY`` / ``YYYY (CV)``), and side-by-side ranked lists (``Tab YYYY``).
Layout constants are arguments with the publishers' values as defaults.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessella.functions.text import leading_spaces, slug
from tessella.operators.cells import (
    SHEET_KEY,
    detect_year_header,
    extract_range,
    extract_record,
    value_grade_pairs,
    is_numeric,
    label_rows,
    numeric_value,
    row_images,
    sheet_catalog as catalog,
    year_sheets,
)
from tessella.operators.joins import null_safe_join
from tessella.operators.windows import indent_hierarchy
from tessella.session import read_table

log = logging.getLogger(__name__)

AREA_SHEET = r"^Cuadro [0-9]+$"
AREA_HEADER_ROW, AREA_FIRST_LABEL_ROW = 5, 10
# Indentation (leading spaces) of each level in the area blocks.
AREA_LEVELS = {10: "total", 15: "group", 20: "leaf"}
# Column offsets of each flow from its year's header column.
AREA_FLOW_OFFSETS = {"imports": 1, "exports": 9}
AREA_YEAR_LABEL = r"^([0-9]{4})([PR]?)$"

# Row prefixes of banners and notes.
IMAGE_BANNERS = ["Fonte", "Fuente", "Nota", "Sumário"]
LABEL_BANNERS = ["Tabela", "Fonte"]

RANKED_SHEET = r"^Tab [0-9]{4}$"
RANKED_LISTS, RANKED_FIRST_ROW, RANKED_LAST_ROW = 4, 5, 24

AREA_COLUMNS = ["file", "member", "sheet", "row_index", "level", "label", "parent_group", "year",
                "is_preliminary", "flow", "value"]


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def area_label_rows(cells: DataFrame) -> DataFrame:
    """Labelled rows of the area blocks with level, parent group and parent rows.

    Rows run from row 10 and stop before the first row without a column-1
    cell; a gap in ``row_index`` is such a row, so the run is the rows whose
    position in the sheet equals their offset from row 10.
    """
    c1 = cells.where((F.col("col_index") == 1) & (F.col("row_index") >= AREA_FIRST_LABEL_ROW))
    by_sheet = Window.partitionBy(*SHEET_KEY)
    pos = F.row_number().over(by_sheet.orderBy("row_index"))
    run = c1.withColumn("_pos", pos).where(F.col("row_index") - F.col("_pos") == AREA_FIRST_LABEL_ROW - 1)
    labels = run.where(F.col("kind") == "string").select(
        *SHEET_KEY, "row_index", F.trim("text").alias("label"), leading_spaces("text").alias("_indent"))
    tree = indent_hierarchy(labels, SHEET_KEY, "row_index", "_indent", "label", AREA_LEVELS)
    running = by_sheet.orderBy("row_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_row = F.last(F.when(F.col("level") == "group", F.col("row_index")), ignorenulls=True).over(running)
    total_row = F.last(F.when(F.col("level") == "total", F.col("row_index")), ignorenulls=True).over(running)
    return tree.withColumns({"parent_row": F.when(F.col("level") == "leaf", group_row)
                                            .when(F.col("level") == "group", total_row)}).drop("_indent")


def area_year_header(cells: DataFrame) -> DataFrame:
    """Header years of the area blocks: ``(sheet, col_index, year, is_preliminary)``."""
    t = F.trim("text")
    h = cells.where((F.col("row_index") == AREA_HEADER_ROW) & (F.col("col_index") >= 2) & t.rlike(AREA_YEAR_LABEL))
    year = F.regexp_extract(t, AREA_YEAR_LABEL, 1).cast("int")
    return h.select(*SHEET_KEY, F.col("col_index").alias("_hcol"), year.alias("year"),
                    (F.regexp_extract(t, AREA_YEAR_LABEL, 2) == "P").alias("is_preliminary")).where(
        F.col("year").between(2000, 2035))


def area_blocks(cells: DataFrame) -> DataFrame:
    """Tidy rows of the area blocks: one per label row, header year and flow.

    The label x year x flow grid is built first and the cells are left-joined
    to it, so a blank cell still gives its row with a NULL value.
    """
    area = cells.where(F.col("sheet").rlike(AREA_SHEET))
    labels = area_label_rows(area)
    header = area_year_header(area)
    grid = null_safe_join(labels, header, SHEET_KEY, "inner")
    offsets = F.array(*[F.struct(F.lit(f).alias("flow"), F.lit(o).alias("off")) for f, o in AREA_FLOW_OFFSETS.items()])
    grid = grid.select("*", F.inline(offsets)).withColumn("col_index", F.col("_hcol") + F.col("off"))
    vals = area.select(*SHEET_KEY, "row_index", "col_index", numeric_value().alias("value"))
    out = null_safe_join(grid, vals, [*SHEET_KEY, "row_index", "col_index"], "left")
    return out.select(*AREA_COLUMNS, "parent_row")


def area_flow_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidy area table, written with a provenance record of its source files, read back."""
    from tessella.session import scratch_location
    from tessella.sinks.parquet import write_parquet
    from tessella.sinks.provenance import provenance_record
    cells = read_cells(spark, data_dir)
    target = scratch_location(spark, "area_flow_blocks")
    blocks = area_blocks(cells).drop("parent_row")
    n = write_parquet(blocks, target, order=["file", "sheet", "row_index"])
    log.info("area blocks: %s rows", n)
    back = spark.read.parquet(target)
    from tessella.session import table_path
    provenance_record(back, f"{target}_provenance", [table_path(data_dir, "sheet_cells")],
                      grain=["file", "sheet", "row_index", "year", "flow"], year_column="year",
                      table="area_flow_blocks")
    return back.select(*AREA_COLUMNS)


def covered_growth(blocks: DataFrame) -> DataFrame:
    """Yearly totals of an account's groups and their growth, per sheet and flow.

    A year is covered when every group has a value. Growth is given only between
    two covered calendar years in a row, so a break in coverage never looks
    like growth or decline; the totals of other years are reported as they are.
    """
    keys = ["file", "member", "sheet", "flow"]
    yearly = blocks.where("level = 'group'").groupBy(*keys, "year").agg(
        F.count("*").alias("n_groups"), F.count("value").alias("n_reported"), F.sum("value").alias("total"))
    yearly = yearly.withColumn("fully_covered", F.col("n_groups") == F.col("n_reported"))
    before = Window.partitionBy(*keys).orderBy("year")
    base = F.when((F.lag("year").over(before) == F.col("year") - 1) & F.lag("fully_covered").over(before), F.lag("total").over(before))
    growth = F.lit(100.0) * (F.try_divide("total", base) - 1)
    return yearly.select(*keys, "year", "n_groups", "n_reported", "fully_covered", "total",
                         F.when(F.col("fully_covered"), growth).alias("growth_pct"))


def covered_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of regional account totals between fully covered years."""
    return covered_growth(area_blocks(read_cells(spark, data_dir)))


def area_blocks_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals against their groups and groups against their leaves, per year and flow."""
    blocks = area_blocks(read_cells(spark, data_dir))
    keys = ["file", "member", "sheet", "year", "flow"]
    parents = blocks.where(F.col("level").isin("total", "group")).select(
        *keys, F.col("row_index").alias("parent_row"), F.col("level").alias("parent_level"),
        F.col("value").alias("parent_value"))
    kids = (blocks.where(F.col("parent_row").isNotNull()).groupBy(*keys, "parent_row")
            .agg(F.sum("value").alias("children_sum"), F.count(F.lit(1)).alias("n_children")))
    out = null_safe_join(parents, kids, [*keys, "parent_row"], "left")
    out = out.withColumns({"children_sum": F.coalesce("children_sum", F.lit(0.0)),
                           "n_children": F.coalesce("n_children", F.lit(0).cast("long"))})
    return out.select("file", "sheet", "year", "flow", "parent_row", "parent_level", "parent_value",
                      "children_sum", "n_children", (F.col("parent_value") - F.col("children_sum")).alias("gap"))


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(read_cells(spark, data_dir))


def sheet_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_images(read_cells(spark, data_dir), IMAGE_BANNERS)


def _year_label_rows(cells: DataFrame) -> DataFrame:
    ys = year_sheets(cells)
    labels = label_rows(ys, LABEL_BANNERS)
    return ys, labels


def labelled_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows of the yearly and CV sheets at one width per workbook."""
    ys, labels = _year_label_rows(read_cells(spark, data_dir))
    width = ys.groupBy("file", "member").agg(F.max("col_index").alias("_w"))
    row_cells = (ys.where(F.col("col_index") >= 2).groupBy(*SHEET_KEY, "row_index")
                 .agg(F.map_from_entries(F.collect_list(F.struct("col_index", "text"))).alias("_m")))
    out = null_safe_join(labels, row_cells, [*SHEET_KEY, "row_index"], "left")
    out = null_safe_join(out, width, ["file", "member"], "left")
    values = F.transform(F.sequence(F.lit(2), F.greatest(F.col("_w"), F.lit(2))),
                         lambda i: F.element_at(F.coalesce(F.col("_m"), F.create_map().cast("map<int,string>")), i))
    values = F.when(F.col("_w") >= 2, values).otherwise(F.array().cast("array<string>"))
    named = F.regexp_extract("sheet", r"^([0-9]{4})", 1).cast("int")
    return out.select("file", "sheet", named.alias("year"), F.col("sheet").endswith(" (CV)").alias("is_cv"),
                      "row_index", "row_label", values.alias("values"))


def labelled_cells(cells: DataFrame) -> DataFrame:
    ys, labels = _year_label_rows(cells)
    vals = ys.where(F.col("col_index") >= 2).select(*SHEET_KEY, "row_index", "col_index",
                                                    numeric_value().alias("value"), F.col("text").alias("value_str"))
    return null_safe_join(labels, vals, [*SHEET_KEY, "row_index"], "inner")


def labelled_cells_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty value cell of a labelled row, with its label."""
    out = labelled_cells(read_cells(spark, data_dir))
    return out.select("file", "sheet", "row_index", "col_index", "row_label", "value", "value_str")


def value_reliability_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each estimate beside the coefficient of variation at the same place of its CV sheet."""
    cells = read_cells(spark, data_dir)
    est = labelled_cells(cells).where(F.col("sheet").rlike(r"^[0-9]{4}$"))
    cv = cells.where(F.col("sheet").rlike(r"^[0-9]{4} \(CV\)$")).select(
        "file", "member", F.regexp_extract("sheet", r"^([0-9]{4})", 1).alias("sheet"), "row_index", "col_index",
        numeric_value().alias("cv"))
    out = null_safe_join(est, cv, [*SHEET_KEY, "row_index", "col_index"], "left")
    return out.select("file", F.col("sheet").cast("int").alias("year"), "row_index", "col_index", "row_label",
                      "value", "cv")


def ranked_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four side-by-side ranked lists stacked; rank is position among complete pairs."""
    cells = read_cells(spark, data_dir)
    r = cells.where(F.col("sheet").rlike(RANKED_SHEET) & F.col("row_index").between(RANKED_FIRST_ROW, RANKED_LAST_ROW)
                    & F.col("col_index").between(1, 2 * RANKED_LISTS))
    r = r.withColumn("list_no", F.ceil(F.col("col_index") / 2).cast("int"))
    is_name = F.col("col_index") % 2 == 1
    pairs = r.groupBy(*SHEET_KEY, "list_no", "row_index").agg(
        F.max(F.when(is_name & (F.col("kind") == "string"), F.col("text"))).alias("name"),
        F.max(F.when(~is_name & is_numeric(), F.col("num"))).alias("share"),
        F.max(~is_name & is_numeric()).alias("has_share"))
    complete = pairs.where(F.col("name").isNotNull() & F.col("has_share"))
    w = Window.partitionBy(*SHEET_KEY, "list_no").orderBy("row_index")
    return complete.select("file", "sheet", "list_no", F.row_number().over(w).alias("rank"), "row_index",
                           "name", "share")


def year_header_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_year_header(read_cells(spark, data_dir))


def label_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers for every sheet name and every area label.

    Distinct originals are computed first, so the Python slug function runs
    once per distinct text, in Arrow batches.
    """
    cells = read_cells(spark, data_dir)
    sheets = cells.select(F.lit("sheet").alias("kind"), F.col("sheet").alias("original")).distinct()
    labels = area_blocks(cells).select(F.lit("label").alias("kind"), F.col("label").alias("original")).distinct()
    both = sheets.unionByName(labels)
    return both.withColumn("slug", slug("original"))


def area_values_usd(spark: SparkSession, data_dir: str, currency: str = "MXN") -> DataFrame:
    """Area blocks converted to US dollars with the exact-year rate of ``currency``."""
    from tessella.operators.joins import fx_convert, merge_rates
    blocks = area_blocks(read_cells(spark, data_dir))
    rates = merge_rates(read_table(spark, data_dir, "fx_rates"), ["currency", "year"])
    mxn = rates.where(F.col("currency") == currency).select(F.col("year").cast("int").alias("year"), "rate")
    out = fx_convert(blocks, mxn, ["year"], "value", "value_usd")
    return out.select("file", "sheet", "row_index", "year", "flow", "value", "rate", "value_usd")


# Publisher layouts of the sheets below; defaults are the published ones.
SECTION_SHEET = r"^[0-9]{4}$|^Cuadro [0-9]+$"
SECTION_HEADERS = {"Exportaciones": "exports", "Importaciones": "imports"}
SECTION_ROWS = (11, 20)
SECTION_FIRST_YEAR = 1990
PRODUCT_SHEET = r"^Cuadro [0-9]+$"
PRODUCT_HEADER_ROW, PRODUCT_CELL = 13, (6, 1)
PRODUCT_FLOW_PREFIXES = {"importaciones": "imports", "exportaciones": "exports"}
RANGE_SHEET, FORM_SHEET = r"^Tabela 10\.[12]$", r"^Tabela 10\.4$"
RANGE_ROWS, RANGE_TOTAL_ROW = (8, 25), 6
RANGE_COLUMNS = {"c": 3, "d": 4, "e": 5, "f": 6, "g": 7, "h": 8}
FORM_ADDRESSES = {"b3": (3, 2), "b4": (4, 2), "b5": (5, 2), "b7": (7, 2), "b8": (8, 2), "b9": (9, 2),
                  "b11": (11, 2), "b12": (12, 2)}
GRADED_FIRST_ROW = 5


def section_flow_fill(cells: DataFrame, members: list[str] | None = None, sheets: str = SECTION_SHEET) -> DataFrame:
    """Sector sheets: a header row opens each flow section and is its total; rows below inherit the flow.

    With ``members`` only those labels are kept besides the headers;
    otherwise every labelled row of a section is a member.
    """
    from tessella.operators.windows import section_fill
    cells = cells.where(F.col("sheet").rlike(sheets))
    rows = cells.where((F.col("col_index") == 1) & F.col("row_index").between(*SECTION_ROWS)
                       & (F.col("kind") == "string")).select(*SHEET_KEY, "row_index", F.col("text").alias("label"))
    filled = section_fill(rows, SHEET_KEY, "row_index", "label", SECTION_HEADERS, members)
    header = detect_year_header(cells, max_row=SECTION_ROWS[0] - 1, first_year=SECTION_FIRST_YEAR)
    years = header.select(*SHEET_KEY, F.inline(F.arrays_zip(F.col("years").alias("year"),
                                                            F.col("columns").alias("col_index"))))
    grid = null_safe_join(filled, years, SHEET_KEY, "inner")
    vals = cells.select(*SHEET_KEY, "row_index", "col_index", numeric_value().alias("value"))
    out = null_safe_join(grid, vals, [*SHEET_KEY, "row_index", "col_index"], "left")
    return out.select("file", "sheet", "row_index", "flow", "sector", "year", "value")


def product_flow_rows(cells: DataFrame, sheets: str = PRODUCT_SHEET) -> DataFrame:
    """Import and export rows found by label prefix in per-product sheets, one row per year."""
    from tessella.operators.cells import unpivot_flow_rows
    out = unpivot_flow_rows(cells.where(F.col("sheet").rlike(sheets)), PRODUCT_HEADER_ROW, PRODUCT_FLOW_PREFIXES, PRODUCT_CELL)
    return out.select("file", "sheet", "product", "row_index", "label", "flow", "year", "status", "value")


def fixed_range_extract(cells: DataFrame, sheets: str = RANGE_SHEET) -> DataFrame:
    """Named measures of rows 8-25 with an integer key in column 1, plus the total of row 6."""
    out = extract_range(cells.where(F.col("sheet").rlike(sheets)), *RANGE_ROWS, 1, RANGE_COLUMNS, RANGE_TOTAL_ROW)
    return out.select("file", "sheet", "row_index", "key", "is_total", *RANGE_COLUMNS)


def form_record_extract(cells: DataFrame, sheets: str = FORM_SHEET) -> DataFrame:
    """One record per sheet from the named cells of column B."""
    out = extract_record(cells.where(F.col("sheet").rlike(sheets)), FORM_ADDRESSES)
    filled = F.greatest(*[F.col(n).isNotNull().cast("int") for n in FORM_ADDRESSES])
    return out.where(filled == 1).select("file", "sheet", *FORM_ADDRESSES)


def unreliable_value_suppression(cells: DataFrame, value_cols: list[int] | None = None) -> DataFrame:
    """Values beside their grade (the next column): ``E`` hidden, ``Z`` kept as zero, flagged.

    Only cells whose next column holds a one-letter grade form a pair; without
    ``value_cols`` they may stand in any column after the label.
    """
    from tessella.operators.filters import suppress_unreliable
    pairs = value_grade_pairs(cells, GRADED_FIRST_ROW, value_cols).where(F.col("grade").rlike(r"^[A-Z]$"))
    out = suppress_unreliable(pairs, "value", "grade")
    return out.select("file", "sheet", "row_index", "col_index", "label", "value", "grade", "published_value",
                      "suppressed", "rounds_to_zero")
