"""Data-quality checks.

Each check returns a report ``(check, observed, violations, passed)`` computed
by aggregates on the executors; only the report (one row per check) reaches
the driver. ``require_passed`` stops a job before it publishes anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "check string, observed long, violations long, passed boolean"


class CheckFailed(RuntimeError):
    """A quality report holds at least one failed check."""


def report_from_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One report row per ``{name: row rule}``; a row violates a rule that is false or NULL."""
    aggs = [F.count(F.lit(1)).alias("_observed")]
    aggs += [F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"_v{i}") for i, rule in enumerate(rules.values())]
    one = df.agg(*aggs)
    parts = [one.select(F.lit(name).alias("check"), F.col("_observed").alias("observed"),
                        F.col(f"_v{i}").alias("violations")) for i, name in enumerate(rules)]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("violations") == 0)


def check_values(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Row rules such as code shape, URL scheme, numeric bounds or sign."""
    return report_from_rules(df, rules)


def check_null_rules(df: DataFrame, rules: dict[str, tuple]) -> DataFrame:
    """``{name: (column, condition)}``: the column is NULL exactly when the condition holds."""
    return report_from_rules(df, {name: F.col(c).isNull() == F.coalesce(cond, F.lit(False))
                                  for name, (c, cond) in rules.items()})


def check_unique(df: DataFrame, keys: list[str], name: str = "unique_key") -> DataFrame:
    """Keys held by more than one row (NULL keys group together)."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.lit(name).alias("check"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("observed"),
                   F.count_if(F.col("_n") > 1).alias("violations")).withColumn("passed", F.col("violations") == 0)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with more than one row, with their row count and whether the rows are identical."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    dup = per.where(F.col("n_rows") > 1)
    variants = (df.join(dup.select(*keys), keys, "left_semi").distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants")))
    return dup.join(variants, keys, "left").withColumn("identical", F.col("_variants") == 1).drop("_variants")


def multiplicity_profile(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """How many distinct records occur once, twice, ... per group (NULL equal to NULL).

    Records are told apart by two independent 64-bit hashes of ``columns``, so
    only 16 bytes and the group travel per row. Hashing skips NULLs, so each
    column's NULL flag is hashed too.
    """
    flags = [F.col(c).isNull() for c in columns]
    per = (df.groupBy(*by, F.xxhash64(F.lit(1), *columns, *flags).alias("_h1"), F.xxhash64(F.lit(2), *columns, *flags).alias("_h2"))
           .agg(F.count(F.lit(1)).alias("multiplicity")))
    return (per.groupBy(*by, "multiplicity").agg(F.count(F.lit(1)).alias("n_records"))
            .withColumn("n_rows", F.col("multiplicity") * F.col("n_records")))


def check_counts(df: DataFrame, by: list[str], expected: DataFrame, name: str = "row_count") -> DataFrame:
    """Row counts per group against ``expected`` (``by`` + ``expected``); missing groups fail."""
    got = df.groupBy(*by).agg(F.count(F.lit(1)).alias("observed"))
    both = got.join(expected, by, "full_outer")
    return both.select(F.lit(name).alias("check"), *by, F.coalesce("observed", F.lit(0)).alias("observed"),
                       "expected", F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)).alias("passed"))


def check_periods(df: DataFrame, by: list[str], period: str, first: int, last: int,
                  known_gaps: list[int] = ()) -> DataFrame:
    """Periods present per group against ``first..last`` minus known gaps, listing both differences."""
    want = [p for p in range(first, last + 1) if p not in set(known_gaps)]
    have = df.groupBy(*by).agg(F.sort_array(F.collect_set(F.col(period).cast("int"))).alias("_have"))
    want_arr = F.array(*[F.lit(p) for p in want])
    return have.select(*by, F.array_except(want_arr, "_have").alias("missing"),
                       F.array_except("_have", want_arr).alias("unexpected")).withColumn(
        "passed", (F.size("missing") == 0) & (F.size("unexpected") == 0))


def check_totals(df: DataFrame, by: list[str], value: str, target, band: float) -> DataFrame:
    """Parts sum to a target (a constant or a column of ``df`` per group) within ``band``.

    Sums run in decimals so that the residual is exact; the residual and its
    percentage are reported, never allocated.
    """
    total = F.sum(F.col(value).cast("decimal(38,9)")).cast("double")
    tgt = F.lit(target) if isinstance(target, (int, float)) else F.first(target, ignorenulls=True)
    agg = df.groupBy(*by).agg(total.alias("parts_sum"), tgt.cast("double").alias("target"))
    residual = F.col("target") - F.col("parts_sum")
    return agg.withColumns({"residual": residual,
                            "residual_pct": F.try_divide(100.0 * residual, F.col("target")),
                            "passed": F.coalesce(F.abs(residual) <= band, F.lit(False))})


def check_identity(df: DataFrame, keys: list[str], part: str, value: str, total: str, terms: dict[str, int],
                   tolerance: float) -> DataFrame:
    """In every group, the row named ``total`` equals the signed sum of the rows in ``terms``.

    For a balance: ``total="balance", terms={"exports": 1, "imports": -1}``. Returns a row
    per group with the value of each named row, the ``gap`` between both sides, and
    ``passed``. A group where one of the rows or values is missing fails with a NULL gap.
    """
    names = [total, *terms]
    wide = df.where(F.col(part).isin(names)).groupBy(*keys).agg(*(F.sum(F.when(F.col(part) == n, F.col(value))).alias(n) for n in names))
    gap = F.col(total) - reduce(lambda x, y: x + y, (sign * F.col(n) for n, sign in terms.items()))
    return wide.withColumn("gap", gap).withColumn("passed", F.coalesce(F.abs("gap") <= tolerance, F.lit(False)))


def check_benchmarks(computed: DataFrame, expected: DataFrame, keys: list[str], value: str,
                     tolerance: float, relative: bool = False) -> DataFrame:
    """Compare computed values with published ones. A published figure with no
    computed counterpart fails; ``relative`` treats the tolerance as a fraction."""
    c = computed.select(*keys, F.col(value).alias("computed"))
    joined = expected.join(c, keys, "left")
    diff = F.abs(F.col("computed") - F.col("expected"))
    limit = F.abs(F.col("expected")) * tolerance if relative else F.lit(tolerance)
    return joined.withColumns({"difference": F.col("computed") - F.col("expected"),
                               "passed": F.coalesce(diff <= limit, F.lit(False))})


def check_rerun(first: DataFrame, second: DataFrame) -> DataFrame:
    """Two runs hold the same multiset of rows (NULL equal to NULL, doubles exact).

    Both runs are tagged and grouped on every column in one shuffle; each
    distinct row contributes the surplus of one side over the other.
    """
    cols = first.columns
    tagged = first.withColumn("_side", F.lit(1)).unionByName(second.select(*cols).withColumn("_side", F.lit(2)))
    per = tagged.groupBy(*cols).agg(F.count_if(F.col("_side") == 1).alias("_a"),
                                    F.count_if(F.col("_side") == 2).alias("_b"))
    out = per.agg(F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("rows_first"),
                  F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("rows_second"),
                  F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))), F.lit(0)).cast("long")
                  .alias("only_in_first"),
                  F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), F.lit(0)).cast("long")
                  .alias("only_in_second"))
    return out.withColumn("passed", (F.col("only_in_first") == 0) & (F.col("only_in_second") == 0))


def require_passed(report: DataFrame, what: str = "quality checks") -> list:
    """Collect a (small) report and raise :class:`CheckFailed` if any row failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed(f"{what} failed: " + "; ".join(str(r.asDict()) for r in failed))
    return rows
