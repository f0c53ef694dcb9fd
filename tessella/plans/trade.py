"""Bilateral creative-goods trade: balances, concentration, shares, growth,
hierarchy and reconciliation checks.

Totals and subtotals share the table with their parts (``CER000`` is all
creative goods, ``CER020`` a group, ``CER021`` a leaf; partner ``0000`` is the
world), so every job filters to one level before summing. Exact repeats of a
row count once. Residuals are reported, never allocated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators.aggregates import concentration_index, pivot_balance, slice_totals
from tessella.operators.joins import derive_component
from tessella.operators.windows import annotate_extreme, share_of_total, top_per_group, yoy_growth
from tessella.session import read_table, table_path

WORLD = "0000"
ALL_GOODS = "CER000"
IMPORTS, EXPORTS = "01", "02"

# Product hierarchy: parent -> children.
PRODUCT_TREE = {
    "CER000": ["CER010", "CER020", "CER030", "CER040", "CER050", "CER060", "CER070"],
    "CER020": ["CER021", "CER022", "CER023"],
}

# Named, possibly overlapping product slices.
PRODUCT_SLICES = {
    "screen": ["CER021", "CER022", "CER023", "CER040"],
    "visual": ["CER030", "CER070"],
    "print_and_screen": ["CER060", "CER021", "CER022"],
}

TRADE_COLUMNS = ["year", "economy", "economy_label", "partner", "partner_label", "flow", "flow_label", "product",
                 "product_label", "value_usd_millions", "share_of_world_pct", "share_by_destination_pct",
                 "share_of_merchandise_pct"]


def read_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade table with exact repeats counted once, value renamed ``value``.

    Filters placed after this are pushed below the de-duplication and into
    the Parquet scan by the optimizer.
    """
    return read_table(spark, data_dir, "trade_flows").distinct().withColumnRenamed("value_usd_millions", "value")


def analyst_scan(spark: SparkSession, path: str, columns: list[str], where: dict) -> DataFrame:
    """Projection and ANDed equality predicates on exact column names.

    Names are quoted with backticks, so a name never turns into a text
    literal; the predicates and the projection reach the Parquet scan.
    """
    from tessella.operators.filters import where_equal
    df = where_equal(spark.read.parquet(path), where)
    return df.select(*[F.col(f"`{c}`") for c in columns])


def analyst_filtered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst_scan(spark, table_path(data_dir, "trade_flows"),
                        ["year", "economy", "partner", "flow", "value_usd_millions"],
                        {"product": ALL_GOODS, "flow_label": "Exports"})


def export_trade_years(spark: SparkSession, data_dir: str) -> str:
    """Store the trade table as one folder per year, rows unchanged, with its row counts per year beside it.

    Returns the folder: ``rows`` holds the year folders, ``counts`` the report.
    """
    from tessella.session import scratch_location
    from tessella.sinks.parquet import write_partitioned
    target = scratch_location(spark, "trade_by_year")
    write_partitioned(read_table(spark, data_dir, "trade_flows"), f"{target}/rows", ["year"], cluster="balanced")
    spark.read.parquet(f"{target}/rows").groupBy("year").agg(F.count("*").alias("n_rows")).write.parquet(f"{target}/counts")
    return target


def read_trade_years(spark: SparkSession, exported: str, years: list[int] | None = None) -> DataFrame:
    """The exported trade rows of ``years`` (default all); folders of other years aren't opened."""
    from tessella.sources.tables import scan_partitioned
    back = scan_partitioned(spark, f"{exported}/rows", "year", years)
    return back.select(*(F.col(c).cast("long" if c == "year" else back.schema[c].dataType).alias(c) for c in TRADE_COLUMNS))


def trade_year_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade table stored as one folder per year, read back in full."""
    return read_trade_years(spark, export_trade_years(spark, data_dir))


def mirror_gaps(trade: DataFrame) -> DataFrame:
    """What each economy reports exporting beside what its partner reports importing.

    Both reports of a flow get the same key (exporter, importer), so one aggregation
    faces them, instead of a join of the table with itself. Rows repeated in every
    column count once; rows with the world as economy or partner are left out.
    An absent row isn't zero: a side without a row or value is NULL, and so is the gap.
    """
    export = F.col("flow") == EXPORTS
    rows = trade.where((F.col("economy") != WORLD) & (F.col("partner") != WORLD) & F.col("flow").isin(IMPORTS, EXPORTS)).distinct()
    faced = rows.select("year", F.when(export, F.col("economy")).otherwise(F.col("partner")).alias("exporter"),
                        F.when(export, F.col("partner")).otherwise(F.col("economy")).alias("importer"), "product",
                        export.alias("_export"), "value_usd_millions")
    exports, imports = F.col("_export"), ~F.col("_export")
    sides = faced.groupBy("year", "exporter", "importer", "product").agg(
        F.sum(F.when(exports, F.col("value_usd_millions"))).alias("exports"),
        F.sum(F.when(imports, F.col("value_usd_millions"))).alias("imports"),
        F.bool_or(exports).alias("_by_exporter"), F.bool_or(imports).alias("_by_importer"))
    reported = (F.when(F.col("_by_exporter") & F.col("_by_importer"), F.lit("both"))
                .when(F.col("_by_exporter"), F.lit("exporter")).otherwise(F.lit("importer")))
    return sides.select("year", "exporter", "importer", "product", "exports", "imports",
                        (F.col("imports") - F.col("exports")).alias("gap"), reported.alias("reported_by"))


def mirror_trade_gaps(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Mirror gaps of ``years`` (default all), read from the exported year folders."""
    return mirror_gaps(read_trade_years(spark, export_trade_years(spark, data_dir), years))


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports minus imports per year, economy, partner and product; an absent flow is NULL."""
    t = read_trade(spark, data_dir)
    return pivot_balance(t, ["year", "economy", "partner", "product"], "flow", "value", EXPORTS, IMPORTS)


def _partner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_trade(spark, data_dir)
    return t.where((F.col("product") == ALL_GOODS) & (F.col("partner") != WORLD))


def trade_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl-Hirschman index of each economy's trade across partners, with the total."""
    rows = _partner_rows(spark, data_dir).where(F.col("value").isNotNull())
    return concentration_index(rows, ["year", "economy", "flow"], "value", "partner").select(
        "year", "economy", "flow", "n_partners", "total", "hhi")


def partner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's percentage of an economy's creative-goods trade in a year and flow."""
    rows = _partner_rows(spark, data_dir)
    return share_of_total(rows, ["year", "economy", "flow"], "value").select(
        "year", "economy", "flow", "partner", "value", "share_pct")


def _world_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_trade(spark, data_dir)
    return t.where((F.col("product") == ALL_GOODS) & (F.col("partner") == WORLD))


def world_trade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth of each economy's trade with the world."""
    w = _world_totals(spark, data_dir).select("economy", "flow", "year", "value")
    return yoy_growth(w, ["economy", "flow"], "year", "value")


def hierarchy_gaps(trade: DataFrame, tree: dict[str, list[str]], keys: list[str], member: str, value: str,
                   tolerance: float = 1e-5) -> DataFrame:
    """Compare every parent row with the sum of its children's non-NULL values.

    Absent children add 0; a NULL parent gives a NULL gap and fails. Should a cell
    hold two different rows of one parent, each is compared and gives a row of its own.
    """
    spark = trade.sparkSession
    edges = spark.createDataFrame([(c, p) for p, cs in tree.items() for c in cs], f"{member} string, parent string")
    children = (trade.join(F.broadcast(edges), member, "inner").groupBy(*keys, "parent")
                .agg(F.sum(value).alias("children_sum")))
    parents = trade.where(F.col(member).isin(list(tree))).select(*keys, F.col(member).alias("parent"),
                                                                  F.col(value).alias("parent_value"))
    out = parents.join(children, [*keys, "parent"], "left").withColumn(
        "children_sum", F.coalesce("children_sum", F.lit(0.0)))
    gap = F.col("parent_value") - F.col("children_sum")
    return out.withColumns({"gap": gap, "passed": F.coalesce(F.abs(gap) <= tolerance, F.lit(False))})


def trade_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["year", "economy", "partner", "flow"]
    out = hierarchy_gaps(read_trade(spark, data_dir), PRODUCT_TREE, keys, "product", "value")
    return out.select(*keys, "parent", "parent_value", "children_sum", "gap", "passed")


def top_export_partners(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest export partners of each economy per year."""
    rows = _partner_rows(spark, data_dir).where((F.col("flow") == EXPORTS) & F.col("value").isNotNull())
    return top_per_group(rows, ["year", "economy"], "value", "partner", k).select(
        "year", "economy", "rank", "partner", "value")


def product_slice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """World totals over named, possibly overlapping product slices."""
    t = read_trade(spark, data_dir).where(F.col("partner") == WORLD)
    return slice_totals(t, PRODUCT_SLICES, "product", "value", ["year", "economy", "flow"]).select(
        "slice", "year", "economy", "flow", "total", "n_members")


def world_total_reconciliation(spark: SparkSession, data_dir: str, band_pct: float = 5.0) -> DataFrame:
    """Published world total against the sum over partners; the residual is reported."""
    t = read_trade(spark, data_dir).where(F.col("product") == ALL_GOODS)
    keys = ["year", "economy", "flow"]
    agg = t.groupBy(*keys).agg(
        F.count_if(F.col("partner") == WORLD).alias("_has_world"),
        F.max(F.when(F.col("partner") == WORLD, F.col("value"))).alias("world"),
        F.coalesce(F.sum(F.when(F.col("partner") != WORLD, F.col("value"))), F.lit(0.0)).alias("partners_sum"))
    residual = F.col("world") - F.col("partners_sum")
    pct = F.lit(100.0) * residual / F.when(F.col("world") != 0, F.col("world"))
    return agg.where(F.col("_has_world") > 0).select(
        *keys, "world", "partners_sum", residual.alias("residual"), pct.alias("residual_pct"),
        F.coalesce(F.abs(pct) <= band_pct, F.lit(False)).alias("passed"))


def trade_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated at the declared grain, and whether their rows are identical."""
    from tessella.operators.quality import duplicate_keys
    t = read_table(spark, data_dir, "trade_flows")
    keys = ["year", "economy", "partner", "flow", "product"]
    return duplicate_keys(t, keys).select(*keys, "n_rows", "identical")


def other_goods_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """All creative goods minus audiovisuals, as a marked derived row per cell and flow."""
    t = read_trade(spark, data_dir)
    cells = t.select("year", "economy", "partner").distinct().withColumn(
        "flow", F.explode(F.array(F.lit(IMPORTS), F.lit(EXPORTS))))
    known = t.select("year", "economy", "partner", "flow", "product", "value")
    base = cells.withColumn("product", F.lit(None).cast("string")).withColumn("value", F.lit(None).cast("double"))
    grid = base.unionByName(known)
    keys = ["year", "economy", "partner", "flow"]
    out = derive_component(grid, keys, "product", ALL_GOODS, "CER020", "CER000X", "value", 3)
    return out.join(cells, keys, "left_semi").select(*keys, "product", "value", "is_derived")


def comparable_world_series(spark: SparkSession, data_dir: str, first: int = 2010, last: int = 2024) -> DataFrame:
    """World totals of the members reported in every year of the window."""
    from tessella.operators.filters import comparable_members
    w = _world_totals(spark, data_dir)
    return comparable_members(w, ["economy", "flow"], "year", "value", first, last).select(
        "economy", "flow", "year", "value")


def smallest_share_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note the product with the smallest share of creative goods per economy, year and flow."""
    groups = PRODUCT_TREE[ALL_GOODS]
    t = read_trade(spark, data_dir).where((F.col("partner") == WORLD) & F.col("product").isin(groups)
                                          & F.col("value").isNotNull())
    keys = ["year", "economy", "flow"]
    shared = share_of_total(t, keys, "value")
    noted = annotate_extreme(shared, keys, "share_pct", "product", "smallest share")
    return noted.select(*keys, "product", "share_pct", "note")
