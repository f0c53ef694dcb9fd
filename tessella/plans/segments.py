"""Segment trade series from headed CSV files.

Each folder ``<segment>__<price basis>`` holds a CSV with ``indice_tiempo``
(an ISO date) and ``expo_<x>``, ``impo_<x>``, ``saldo_comercial_<x>`` columns.
The job stacks them into ``(year, segment, price_basis, flow, value)`` rows and
derives the goods remainder as total minus a known segment, marked derived. The
remainder is taken at constant prices only: at current prices the published
segments don't add up to the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.periods import year_from_iso
from tessella.operators.joins import derive_component
from tessella.operators.quality import check_identity
from tessella.sources.feeds import read_tagged_csv, union_all, unpivot_measures

FOLDER_PATTERN = r"^(.+)__(.+)$"
MEASURE_PREFIXES = {"expo_": "exports", "impo_": "imports", "saldo_comercial_": "balance"}
SEGMENT_COLUMNS = ["year", "segment", "price_basis", "flow", "source_file", "value", "is_derived"]


def segment_trade_table(spark: SparkSession, root: str, total: str = "total", known: str = "audiovisual",
                        derived: str = "other_goods", derived_basis: str = "constant") -> DataFrame:
    """Tidy segment trade rows from the CSV folders under ``root`` plus the derived remainder.

    The remainder ``total - known`` is rounded to 3 decimals, covers every
    year and flow present at ``derived_basis``, and is NULL when either side is
    absent or NULL.
    """
    frames = read_tagged_csv(spark, root, FOLDER_PATTERN, ["segment", "price_basis"])
    long = []
    for df in frames.values():
        d = df.withColumn("year", year_from_iso("indice_tiempo").cast("long"))
        long.append(unpivot_measures(d, ["year", "segment", "price_basis", "source_file"], MEASURE_PREFIXES))
    rows = union_all(long).withColumn("is_derived", F.lit(False))
    keys = ["year", "flow", "price_basis"]
    goods = derive_component(rows.where(F.col("price_basis") == derived_basis).select(*keys, "segment", "value"), keys, "segment", total, known, derived, "value")
    goods = goods.withColumn("source_file", F.lit(None).cast("string"))
    return rows.select(*SEGMENT_COLUMNS).unionByName(goods.select(*SEGMENT_COLUMNS))


def segment_balances(segments: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Whether each published balance equals exports minus imports, per year, segment and price basis.

    Derived rows aren't checked. A segment published without its balance fails, as a missing figure.
    """
    return check_identity(segments.where("not is_derived"), ["year", "segment", "price_basis"], "flow", "value", "balance",
                          {"exports": 1, "imports": -1}, tolerance)
