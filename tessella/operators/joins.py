"""Joins and lookups.

Small dimensions (code lists, exchange rates, crosswalks) are broadcast only
after their size is checked; beyond the bound the join falls back to a
shuffle join, so no plan depends on a dimension staying small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest dimension that may be broadcast: rows, and bytes of its rows written as JSON.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows whose JSON text takes at most ``max_bytes``.

    One small job measures both; it reads at most ``max_rows + 1`` rows, so a
    large input is rejected without being read in full.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in dim.columns])
    probe = dim.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"),
                                        F.coalesce(F.sum(F.octet_length(F.to_json(row))), F.lit(0)).alias("b")).first()
    return probe["n"] <= max_rows and probe["b"] <= max_bytes


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``dim`` if it fits the row and byte bounds, else leave it to a shuffle join."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, max_bytes) else dim


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition where NULL keys match each other."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` with NULL matching NULL; the keys appear once, from the left."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def lookup_enrich(df: DataFrame, dim: DataFrame, on: list[str] | str, columns: list[str],
                  fallback: dict[str, Column] | None = None) -> DataFrame:
    """Many-to-one left lookup; a miss gives NULL or the fallback.

    ``dim`` should be unique on ``on``; a key listed twice keeps its smallest
    row, so the facts are never multiplied and the choice never depends on
    row order.
    """
    on = [on] if isinstance(on, str) else on
    one = dim.groupBy(*on).agg(F.min(F.struct(*columns)).alias("_d")).select(*on, *[F.col(f"_d.{c}") for c in columns])
    d = bounded_broadcast(one)
    out = df.join(d, on, "left")
    for name, expr in (fallback or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), expr))
    return out


def attach_counts(panel: DataFrame, other: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Left-join the row count of ``other`` per key; NULL keys match; no match gives 0.

    ``other`` is aggregated before the join, so the join sees one row per key
    on both sides however large or skewed ``other`` is.
    """
    counts = other.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    out = null_safe_join(panel, counts, keys, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))


def merge_rates(rates: DataFrame, key: list[str], rate: str = "rate", order: str = "row_index",
                source: str = "source", primary: str = "primary", supplement: str = "supplement",
                year: str = "year", first_year: int = 2000, last_year: int = 2035) -> DataFrame:
    """One rate per key: usable primary rates first, supplement rates for the rest.

    A primary rate is usable when non-NULL, non-zero and dated within the year
    range; several usable rows resolve to the largest ``order`` (the later
    correction). Supplement rows fill keys without a usable primary rate.
    Rates are never carried to other years.
    """
    ok = F.col(rate).isNotNull() & (F.col(rate) != 0)
    prim = (rates.where((F.col(source) == primary) & ok & F.col(year).between(first_year, last_year))
            .groupBy(*key).agg(F.max_by(rate, order).alias("_p")))
    supp = (rates.where((F.col(source) == supplement) & ok)
            .groupBy(*key).agg(F.max_by(rate, order).alias("_s")))
    both = prim.join(supp, key, "full_outer")
    return both.select(*key, F.coalesce("_p", "_s").alias(rate),
                       F.when(F.col("_p").isNotNull(), F.lit(primary)).otherwise(F.lit(supplement)).alias(source))


def fx_convert(df: DataFrame, rates: DataFrame, on: list[str], value: str, out: str,
               rate: str = "rate", digits: int = 6, only_when: Column | None = None) -> DataFrame:
    """``round(value / rate, digits)`` by exact key, keeping the rate.

    A missing value or a missing or zero rate gives NULL. Rows failing
    ``only_when`` (e.g. constant-price rows) get neither rate nor result.
    """
    r = bounded_broadcast(rates.select(*on, F.col(rate).alias("_rate")))
    joined = df.join(r, on, "left")
    applies = F.lit(True) if only_when is None else F.coalesce(only_when, F.lit(False))
    rate_col = F.when(applies, F.col("_rate"))
    result = F.round(F.try_divide(F.col(value), F.when(rate_col != 0, rate_col)), digits)
    return joined.withColumn(rate, rate_col).withColumn(out, result).drop("_rate")


def rebase_factors(annual: DataFrame, period: str, value: str, base, by: list[str] = (),
                   strict: bool = True) -> DataFrame:
    """``factor = value(base) / value(period)`` per series.

    With ``strict`` a series lacking the base period makes the job fail;
    otherwise its factors are NULL. A zero or NULL mean gives NULL.
    """
    by = list(by)
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    base_value = F.max(F.when(F.col(period) == base, F.col(value))).over(w)
    has_base = F.max(F.when(F.col(period) == base, F.lit(1)).otherwise(F.lit(0))).over(w)
    out = annual.withColumn("_base", base_value).withColumn("_has", has_base)
    if strict:
        out = out.withColumn("_base", F.when(F.col("_has") == 1, F.col("_base")).otherwise(
            F.raise_error(F.lit(f"base period {base} is absent")).cast("double")))
    factor = F.try_divide(F.col("_base"), F.when(F.col(value) != 0, F.col(value)))
    return out.withColumn("factor", F.when(F.col("_base") != 0, factor)).drop("_base", "_has")


def deflate_columns(df: DataFrame, factors: DataFrame, on: str, columns: list[str],
                    suffix: str = "_ipca", factor: str = "factor") -> DataFrame:
    """Add ``<column><suffix> = column * factor`` by ``on``; nominal columns stay.

    Absent columns are skipped. A rerun replaces the added columns instead of
    adding new ones. A key without a factor gives NULL.
    """
    present = [c for c in columns if c in df.columns]
    base = df.drop(*[c + suffix for c in present if c + suffix in df.columns])
    f = bounded_broadcast(factors.select(on, F.col(factor).alias("_factor")))
    out = base.join(f, on, "left")
    return out.withColumns({c + suffix: F.col(c) * F.col("_factor") for c in present}).drop("_factor")


def derive_component(df: DataFrame, keys: list[str], member: str, total: str, known: str,
                     label: str, value: str, digits: int = 3) -> DataFrame:
    """Rows ``label = total - known`` for every key combination, marked ``is_derived``.

    NULL when either side is absent or NULL; the published rows are untouched.
    """
    grid = df.select(*keys).distinct()
    t = df.where(F.col(member) == total).groupBy(*keys).agg(F.max(value).alias("_t"))
    k = df.where(F.col(member) == known).groupBy(*keys).agg(F.max(value).alias("_k"))
    out = grid.join(t, keys, "left").join(k, keys, "left")
    return out.select(*keys, F.lit(label).alias(member),
                      F.round(F.col("_t") - F.col("_k"), digits).alias(value),
                      F.lit(True).alias("is_derived"))


def allocate_shares(shares: DataFrame, totals: DataFrame, keys: list[str], share: str, total: str,
                    out: str = "allocated", digits: int = 2) -> DataFrame:
    """``round(total * share / 100, digits)`` per part; the remainder is reported, never spread."""
    t = bounded_broadcast(totals.select(*keys, total))
    joined = shares.join(t, keys, "inner").withColumn(out, F.round(F.col(total) * F.col(share) / 100.0, digits))
    w = Window.partitionBy(*keys)
    return joined.withColumn("unallocated", F.round(F.col(total) - F.sum(out).over(w), digits))


def crosswalk_join(df: DataFrame, crosswalk: DataFrame, code: Column, system_code: str = "source_code",
                   keep: list[str] = ("spine_domain", "mapping_confidence")) -> DataFrame:
    """Tag facts with crosswalk columns by exact code (inner join)."""
    cw = bounded_broadcast(crosswalk.select(F.col(system_code).alias("_code"), *keep))
    return df.join(cw, code == F.col("_code"), "inner").drop("_code")


def directory_link(directory: DataFrame, facts: DataFrame, pointer: str, fact_key: str):
    """Resolve entities to the facts their pointer names (many-to-many).

    Returns ``(linked, unlinked)``: NULL pointers match nothing and land in
    ``unlinked`` together with pointers naming no fact.
    """
    linked = directory.join(facts, directory[pointer] == facts[fact_key], "inner")
    unlinked = directory.join(facts, directory[pointer] == facts[fact_key], "left_anti")
    return linked, unlinked
