"""Publishing: rerun identity, dated snapshots, provenance records, benchmark
comparisons, share allocation and pseudonymised identifiers."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.codes import pad_code
from tessella.session import read_table, scratch_location, table_path

log = logging.getLogger(__name__)

PANEL_SNAPSHOT_COLUMNS = ["snapshot_date", "year", "state", "municipality", "class_code", "n_jobs"]
DEFAULT_AS_OF = "2025-01-01"


def rerun_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the employment panel twice from scratch and compare the row multisets."""
    from tessella.operators.quality import check_rerun
    from tessella.plans.microdata import employment_panel
    first = employment_panel(spark, data_dir)
    second = employment_panel(spark, data_dir)
    return check_rerun(first, second)


def dated_panel_snapshots(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          root: str | None = None) -> DataFrame:
    """Publish the panel as the snapshot of ``as_of`` and read that date back.

    Snapshots of other dates under ``root`` stay unchanged; publishing the
    same date again replaces only that date.
    """
    from tessella.plans.microdata import build_panel, read_microdata
    from tessella.session import intermediates
    from tessella.sinks.parquet import write_snapshot
    root = root or scratch_location(spark, "panel_snapshots")
    with intermediates(spark):
        panel = build_panel(*read_microdata(spark, data_dir))
        back = write_snapshot(panel, root, as_of)
    return back.select(*[F.col(c) for c in PANEL_SNAPSHOT_COLUMNS]).withColumn("year", F.col("year").cast("int"))


def provenance_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three tidy tables, each with its provenance record, and return the records."""
    from tessella.plans.series import tidy_series
    from tessella.plans.sheets import area_blocks
    from tessella.plans.trade import TRADE_COLUMNS
    from tessella.sinks.parquet import write_parquet, write_partitioned
    from tessella.sinks.provenance import provenance_record
    root = scratch_location(spark, "published")
    tables = []
    trade = read_table(spark, data_dir, "trade_flows")
    write_partitioned(trade, f"{root}/trade_flows", ["year"], cluster="balanced")
    tables.append(("trade_flows", ["year", "economy", "partner", "flow", "product"], "year",
                   spark.read.parquet(f"{root}/trade_flows").select(*TRADE_COLUMNS)))
    write_parquet(area_blocks(read_table(spark, data_dir, "sheet_cells")).drop("parent_row"), f"{root}/area_blocks")
    tables.append(("area_flow_blocks", ["file", "sheet", "row_index", "year", "flow"], "year",
                   spark.read.parquet(f"{root}/area_blocks")))
    write_parquet(tidy_series(read_table(spark, data_dir, "series_points")), f"{root}/monthly_series")
    tables.append(("monthly_series", ["series_code", "date"], "year", spark.read.parquet(f"{root}/monthly_series")))
    sources = {"trade_flows": ["trade_flows"], "area_flow_blocks": ["sheet_cells"], "monthly_series": ["series_points"]}
    records = None
    for name, grain, year, df in tables:
        rec = provenance_record(df, f"{root}/_provenance/{name}", [table_path(data_dir, s) for s in sources[name]],
                                grain, year, table=name)
        records = rec if records is None else records.unionByName(rec)
    return records.drop("written_at")


def benchmark_comparison(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Computed creative-goods totals against the published all-goods figures.

    For each economy, flow and year the published world total of all
    creative goods is the benchmark; the computed figure is the sum of the
    seven group categories. A published figure without a computed one fails;
    the tolerance is relative (5% by default).
    """
    from tessella.operators.quality import check_benchmarks
    from tessella.plans.trade import ALL_GOODS, PRODUCT_TREE, WORLD, read_trade
    t = read_trade(spark, data_dir).where(F.col("partner") == WORLD)
    keys = ["year", "economy", "flow"]
    expected = (t.where((F.col("product") == ALL_GOODS) & F.col("value").isNotNull())
                .groupBy(*keys).agg(F.max("value").alias("expected")))
    computed = (t.where(F.col("product").isin(PRODUCT_TREE[ALL_GOODS])).groupBy(*keys)
                .agg(F.sum("value").alias("computed")))
    return check_benchmarks(computed, expected, keys, "computed", tolerance, relative=True).select(
        *keys, "expected", "computed", "difference", "passed")


def segment_share_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each economy's published world total to partners by their published shares.

    ``allocated = round(total * share / 100, 2)``; what the shares leave is
    reported as ``unallocated`` on every row of the group, never spread.
    """
    from tessella.operators.joins import allocate_shares
    from tessella.plans.trade import ALL_GOODS, WORLD, read_trade
    t = read_trade(spark, data_dir).where(F.col("product") == ALL_GOODS)
    keys = ["year", "economy", "flow"]
    totals = (t.where((F.col("partner") == WORLD) & F.col("value").isNotNull())
              .groupBy(*keys).agg(F.max("value").alias("total")))
    shares = t.where((F.col("partner") != WORLD) & F.col("share_by_destination_pct").isNotNull()).select(
        *keys, "partner", F.col("share_by_destination_pct").alias("share_pct"))
    return allocate_shares(shares, totals, keys, "share_pct", "total").select(
        *keys, "partner", "share_pct", "total", "allocated", "unallocated")


def pseudonymise(df: DataFrame, column: str, salts: DataFrame, width: int = 11, out: str | None = None) -> DataFrame:
    """Replace an identifier by the first 16 hex digits of SHA-256(salt + id padded to ``width``).

    The same identifier gives the same key in every year. ``salts`` is a table
    with one row and the column ``salt``, kept where only this job may read it;
    its value is looked up while the query runs, so it stands in no plan, setting or log.
    """
    padded = pad_code(F.col(column).cast("string"), width)
    key = F.substring(F.sha2(F.concat(salts.select("salt").scalar(), padded), 256), 1, 16)
    return df.withColumn(out or column, key)
