"""Order-dependent operators as window functions.

Every window is partitioned by a series, sheet or group key, so no single task
ever sees more than one series; order always comes from an explicit column
(date, year or ``row_index``), never from file or partition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _running(by: list[str], order) -> Window:
    return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def chain_index(df: DataFrame, series: list[str], order: str, pct: str, out: str = "index",
                base: float = 100.0) -> DataFrame:
    """``base * prod(1 + pct/100)`` in ``order``, including the current period.

    ``product`` skips NULLs, so a running count of missing changes makes the
    index NULL from the first missing change on.
    """
    w = _running(series, order)
    factor = F.product(F.lit(1.0) + F.col(pct) / 100.0).over(w)
    missing = F.sum(F.col(pct).isNull().cast("int")).over(w)
    return df.withColumn(out, F.when(missing == 0, F.lit(base) * factor))


def yoy_growth(df: DataFrame, series: list[str], period: str, value: str, out: str = "growth_pct",
               digits: int = 2) -> DataFrame:
    """Percentage change from period - 1, rounded half away from zero.

    NULL for the first period, across a gap, when either value is NULL, or
    when the previous value is 0.
    """
    w = Window.partitionBy(*series).orderBy(period)
    prev = F.lag(value).over(w)
    prev_period = F.lag(period).over(w)
    prev_ok = F.when(prev_period == F.col(period) - 1, prev)
    growth = F.round(F.lit(100.0) * (F.try_divide(F.col(value), F.when(prev_ok != 0, prev_ok)) - 1), digits)
    return df.withColumn(out, growth)


def share_of_total(df: DataFrame, by: list[str], value: str, out: str = "share_pct") -> DataFrame:
    """A member's percentage of the sum of non-NULL member values; NULL when the sum is 0."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(out, F.lit(100.0) * F.try_divide(F.col(value), F.when(total != 0, total)))


def neighbour_anomaly(df: DataFrame, series: list[str], period: str, value: str,
                      interior_ratio: float = 0.5, first_ratio: float = 0.9) -> DataFrame:
    """Flag periods far below their neighbours.

    Interior: ``value < interior_ratio * mean(prev, next)``; first period:
    ``value < first_ratio * next``; the last period and single-period series
    are never flagged.
    """
    w = Window.partitionBy(*series).orderBy(period)
    out = df.withColumns({"prev_value": F.lag(value).over(w), "next_value": F.lead(value).over(w)})
    prev, nxt, v = F.col("prev_value"), F.col("next_value"), F.col(value)
    flagged = (F.when(prev.isNotNull() & nxt.isNotNull(), v < interior_ratio * (prev + nxt) / 2.0)
               .when(prev.isNull() & nxt.isNotNull(), v < first_ratio * nxt)
               .otherwise(F.lit(False)))
    return out.withColumn("flagged", F.coalesce(flagged, F.lit(False)))


def indent_hierarchy(rows: DataFrame, sheet: list[str], order: str, indent: str, label: str,
                     levels: dict[int, str] | None = None, group_level: str = "group",
                     leaf_level: str = "leaf") -> DataFrame:
    """Levels from indentation and the last group above each leaf.

    ``levels`` maps leading spaces to a level (default 10 total, 15 group,
    20 leaf); rows with other indents are dropped. A total does not reset the
    current group.
    """
    levels = levels or {10: "total", 15: "group", 20: "leaf"}
    level = F.lit(None).cast("string")
    for n, name in levels.items():
        level = F.when(F.col(indent) == n, F.lit(name)).otherwise(level)
    kept = rows.withColumn("level", level).where(F.col("level").isNotNull())
    last_group = F.last(F.when(F.col("level") == group_level, F.col(label)), ignorenulls=True).over(
        _running(sheet, order))
    return kept.withColumn("parent_group", F.when(F.col("level") == leaf_level, last_group))


def section_fill(rows: DataFrame, sheet: list[str], order: str, label: str, headers: dict[str, str],
                 members: list[str] | None = None, total_label: str = "Total", out: str = "sector") -> DataFrame:
    """A header row opens a flow section and is that flow's total; member rows
    below inherit the flow; other rows are dropped. ``members=None`` keeps
    every labelled row of a section. A header is a label that starts with a key of
    ``headers``, in any case."""
    clean = F.trim(F.col(label))
    flow_here = F.lit(None).cast("string")
    for text, flow in headers.items():
        flow_here = F.when(F.lower(clean).startswith(text.lower()), F.lit(flow)).otherwise(flow_here)
    result = rows.withColumn("_hdr", flow_here)
    result = result.withColumn("flow", F.last("_hdr", ignorenulls=True).over(_running(sheet, order)))
    is_member = F.lit(True) if members is None else clean.isin(list(members))
    result = result.where(F.col("flow").isNotNull() & (F.col("_hdr").isNotNull() | is_member))
    return result.withColumn(out, F.when(F.col("_hdr").isNotNull(), F.lit(total_label)).otherwise(clean)).drop("_hdr")


def block_cutoff(rows: DataFrame, sheet: list[str], order: str, stop: Column, start: int | None = None) -> DataFrame:
    """Keep rows before the first stop row of each sheet (all rows when none stops)."""
    eligible = stop if start is None else (stop & (F.col(order) >= start))
    first_stop = F.min(F.when(eligible, F.col(order))).over(Window.partitionBy(*sheet))
    out = rows.withColumn("_stop", first_stop)
    return out.where(F.col("_stop").isNull() | (F.col(order) < F.col("_stop"))).drop("_stop")


def position_rank(df: DataFrame, by: list[str], order: str, out: str = "rank") -> DataFrame:
    """Rank by position (``order``), not by value: 1, 2, 3 ... per group."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*by).orderBy(order)))


def top_per_group(df: DataFrame, by: list[str], value: str, tie: str, k: int, out: str = "rank") -> DataFrame:
    """The ``k`` largest rows per group; ties go to the smaller ``tie``."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(tie).asc())
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def annotate_extreme(df: DataFrame, by: list[str], value: str, tie: str, note: str,
                     out: str = "note", eligible: Column | None = None) -> DataFrame:
    """Attach ``note`` to exactly one row per group: the smallest value, ties to the smaller ``tie``."""
    cond = F.col(value).isNotNull() if eligible is None else (F.col(value).isNotNull() & eligible)
    w = Window.partitionBy(*by).orderBy(F.when(cond, 0).otherwise(1), F.col(value).asc(), F.col(tie).asc())
    rn = F.row_number().over(w)
    return df.withColumn(out, F.when((rn == 1) & cond, F.lit(note)))
