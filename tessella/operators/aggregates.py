"""Aggregations.

Exact medians are the one aggregate whose state grows with a group: Spark's
``median`` keeps each group's distinct values in memory. They are therefore
computed by a distributed rank selection that range-partitions the value
histogram of all groups across many tasks (``ranked_medians``). Everything else here is an algebraic
aggregate with map-side partial aggregation, so a hot key costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessella.operators.joins import null_safe_join
from tessella.session import materialize


def share_of(column, values) -> Column:
    """Fraction (0-1) of non-NULL values in a set; NULL when the group has none."""
    c = F.col(column) if isinstance(column, str) else column
    return F.avg(c.isin(list(values)).cast("double"))


def group_shares(df: DataFrame, keys: list[str], shares: dict[str, tuple],
                 means: dict[str, str] | None = None) -> DataFrame:
    """Per group, ``{name: (column, values)}`` shares and ``{name: column}`` means of indicators."""
    aggs = [share_of(c, v).alias(n) for n, (c, v) in shares.items()]
    aggs += [F.avg(F.col(c).cast("double")).alias(n) for n, c in (means or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def _bucket(value: Column) -> Column:
    """The bucket of a value: buckets follow the order of the values and widen with their size, about a thirtieth of it."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * 32)


def _middle_ranges(values: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """For each group and measure, the buckets that hold its middle values, as ``_in_<measure>``.

    The struct has the first and last bucket and the ranks of the lower and upper middle
    value counted from the first one's start. A group has some thousands of buckets at most,
    whatever the data.
    """
    stacked = values.select(*keys, F.inline(F.array(*[F.struct(F.lit(i).alias("_m"), _bucket(F.col(m)).alias("_bucket")) for i, m in enumerate(measures)])))
    # One row per bucket counts all measures, as their values often fall into the same buckets.
    buckets = stacked.where(F.col("_bucket").isNotNull()).groupBy(*keys, "_bucket").agg(
        *[F.count_if(F.col("_m") == i).alias(f"_c{i}") for i in range(len(measures))])
    ordered = Window.partitionBy(*keys).orderBy("_bucket")
    frames = {"n": ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), "upto": ordered.rowsBetween(Window.unboundedPreceding, 0)}
    counted = buckets.select("*", *[F.sum(f"_c{i}").over(w).alias(f"_{name}{i}") for i in range(len(measures)) for name, w in frames.items()])

    def located(i: int):
        c, n, upto = F.col(f"_c{i}"), F.col(f"_n{i}"), F.col(f"_upto{i}")
        k1, k2, before = F.floor((n + 1) / 2), F.floor(n / 2) + 1, upto - c
        of = lambda aggregate, value: aggregate(F.when((c > 0) & (before < k2) & (k1 <= upto), value))
        start = of(F.min, before)
        return F.struct(of(F.min, F.col("_bucket")).alias("_from"), of(F.max, F.col("_bucket")).alias("_to"),
                        (of(F.min, k1) - start).alias("_k1"), (of(F.min, k2) - start).alias("_k2"))

    return counted.groupBy(*keys).agg(*[located(i).alias(f"_in_{m}") for i, m in enumerate(measures)])


def ranked_medians(df: DataFrame, keys: list[str], column: str | dict[str, str], name: str | None = None) -> DataFrame:
    """Exact medians per group by distributed rank selection.

    ``column`` is one column (named ``name`` in the result) or a dict
    ``{name: column}``. ``df`` is read twice. The first pass counts values in
    buckets, which shows the narrow range where each group's middle
    values lie. The second takes only the values in that range into the
    histogram ``(keys, measure, value) -> count``, so most values are never
    shuffled. The histogram is combined map-side, then
    range-partitioned on ``(keys, measure, value)`` so a large group spans
    many tasks, even if all its values fall into one bucket. Running counts are taken inside each task's slice and start from
    the counts of earlier slices (a tiny per-slice table), and the one or two
    middle values are picked. No task ever holds a whole group. NULLs are
    ignored; an even count averages the middle two like ``median``; a group
    without values gets no row (or NULL when other measures have values).
    """
    columns = column if isinstance(column, dict) else {name: column}
    values = df.select(*keys, *[F.col(c).cast("double").alias(f"_v_{n}") for n, c in columns.items()])
    measures = [f"_v_{n}" for n in columns]
    # Stored, so that its size is known and the values are only shuffled to it if there are very many groups.
    middle = materialize(_middle_ranges(values, keys, measures), "median_ranges")
    near = F.array(*[F.when(_bucket(F.col(m)).between(F.col(f"_in_{m}._from"), F.col(f"_in_{m}._to")), F.struct(
        F.lit(i).alias("_m"), F.col(m).alias("_v"), F.col(f"_in_{m}._k1"), F.col(f"_in_{m}._k2"))) for i, m in enumerate(measures)])
    stacked = null_safe_join(values, middle, keys, "inner").select(*keys, F.inline(near)).where(F.col("_v").isNotNull())
    groups = [*keys, "_m"]
    hist = stacked.groupBy(*groups, "_k1", "_k2", "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Stored once: the running counts and the slice totals below must see the same slices.
    ranged = materialize(hist.repartitionByRange(*groups, "_v").withColumn("_pid", F.spark_partition_id()),
                         "median_histogram")
    slices = ranged.groupBy("_pid", *groups).agg(F.sum("_c").alias("_c"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # The count of the earlier slices comes first in a slice, as a row without a value, so no join has to bring it there.
    before = slices.withColumn("_c", F.sum("_c").over(earlier)).where(F.col("_c").isNotNull())
    in_slice = Window.partitionBy("_pid", *groups).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.unionByName(before, allowMissingColumns=True).withColumn("_cum", F.sum("_c").over(in_slice))
    cum, prev = F.col("_cum"), F.col("_cum") - F.col("_c")
    picked = counted.where(F.col("_v").isNotNull()).select(
        *groups, F.when((prev < F.col("_k1")) & (F.col("_k1") <= cum), F.col("_v")).alias("_lo"),
        F.when((prev < F.col("_k2")) & (F.col("_k2") <= cum), F.col("_v")).alias("_hi"))
    picked = picked.where(F.col("_lo").isNotNull() | F.col("_hi").isNotNull())
    lo, hi = F.max("_lo"), F.max("_hi")
    per_measure = picked.groupBy(*groups).agg((lo + (hi - lo) * 0.5).alias("_median"))
    return per_measure.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_m") == i, F.col("_median"))).alias(n) for i, n in enumerate(columns)])


def group_medians(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Exact medians ``{name: column}`` per group; NULL keys form groups, groups without values get NULL."""
    groups = df.select(*keys).distinct()
    return null_safe_join(groups, ranked_medians(df, keys, columns), keys, "left").select(*keys, *columns)


def annual_mean(df: DataFrame, by: list[str], date: str, value: str) -> DataFrame:
    """Calendar-year mean of a monthly value per series; partial years use their months."""
    return (df.groupBy(*by, F.year(date).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_months"), F.count(value).alias("n_values"),
                 F.avg(value).alias("mean")))


def period_totals(df: DataFrame, by: str, value: str) -> DataFrame:
    """Count, sum and mean per ``by`` value plus one overall row whose ``by`` is NULL."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n_pay"),
            F.sum(value).alias("pay_sum"), F.avg(value).alias("pay_mean")]
    return df.rollup(by).agg(*aggs)


def cut_overlap(df: DataFrame, by: list[str], a: str, b: str) -> DataFrame:
    """All rows, rows in cut A, in cut B and in both, in one pass."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(a)).alias("n_cut_a"),
                               F.count_if(F.col(b)).alias("n_cut_b"),
                               F.count_if(F.col(a) & F.col(b)).alias("n_both"))


def null_rates(columns: dict[str, str]) -> list[Column]:
    """``{name: column}`` fractions of NULL values, as aggregate expressions."""
    return [F.avg(F.col(c).isNull().cast("double")).alias(n) for n, c in columns.items()]


def value_counts(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Frequency of every non-NULL value of each column per group, with distinct and NULL counts.

    The columns are stacked into ``(column, value)`` pairs by one unpivot, so a
    single aggregate serves all of them.
    """
    stacked = df.select(*by, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        by, columns, "column", "value")
    counts = stacked.groupBy("column", *by, "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column", *by)
    out = counts.withColumn("n_distinct", F.count("value").over(w)).withColumn(
        "n_null", F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n_rows"))).over(w), F.lit(0)))
    return out.where(F.col("value").isNotNull())


def distinct_dimension(df: DataFrame, key: str, attribute: str, exclude: list[str] = (),
                       by: list[str] = ()) -> DataFrame:
    """One attribute per key: the most frequent, ties to the alphabetically first.

    Counting ``(key, attribute)`` pairs first keeps each group's state to one
    row per distinct attribute, however many rows the key has.
    """
    pairs = df.where(F.col(key).isNotNull()).groupBy(key, attribute).agg(F.count(F.lit(1)).alias("_n"))
    usable = pairs.where(F.col(attribute).isNotNull() & ~F.col(attribute).isin(list(exclude)))
    best = usable.groupBy(key).agg(
        F.min_by(attribute, F.struct(-F.col("_n"), F.col(attribute))).alias(attribute),
        F.count(F.lit(1)).alias("n_states"))
    return best


def series_summary(df: DataFrame, series: str, date: str, value: str, year: str = "year") -> DataFrame:
    """Rows, first and last year, and the value at the latest date (even if NULL)."""
    return df.groupBy(series).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.max(date).alias("last_date"),
        F.max_by(F.struct(F.col(value).alias("v")), date)["v"].alias("last_value"))


def concentration_index(df: DataFrame, by: list[str], value: str, member: str) -> DataFrame:
    """Herfindahl-Hirschman index per group: the sum over members of (member total / group total)^2.

    Values are first summed per member, so a member reported on several rows
    is one market share, not several; the index lies in 0-1 and is NULL when
    the group total is 0.
    """
    per_member = df.groupBy(*by, member).agg(F.sum(value).alias("_x"))
    agg = per_member.groupBy(*by).agg(F.count(F.lit(1)).alias("n_partners"), F.sum("_x").alias("total"),
                                      F.sum(F.col("_x") * F.col("_x")).alias("_sq"))
    hhi = F.when(F.col("total") != 0, F.col("_sq") / (F.col("total") * F.col("total")))
    return agg.withColumn("hhi", hhi).drop("_sq")


def slice_totals(df: DataFrame, slices: dict[str, list[str]], member: str, value: str,
                 by: list[str]) -> DataFrame:
    """Sums over named, possibly overlapping member sets, via a broadcast ``(slice, member)`` map."""
    spark = df.sparkSession
    pairs = spark.createDataFrame([(s, m) for s, ms in slices.items() for m in ms],
                                  f"slice string, {member} string")
    joined = df.join(F.broadcast(pairs), member, "inner")
    return joined.groupBy("slice", *by).agg(F.sum(value).alias("total"),
                                            F.count(F.lit(1)).alias("n_members"))


def pivot_balance(df: DataFrame, keys: list[str], flow: str, value: str, plus: str, minus: str,
                  names: tuple[str, str] = ("exports", "imports")) -> DataFrame:
    """``plus - minus`` per key from long flow rows; an absent flow is NULL, never zero."""
    p = df.groupBy(*keys).agg(F.max(F.when(F.col(flow) == plus, F.col(value))).alias(names[0]),
                              F.max(F.when(F.col(flow) == minus, F.col(value))).alias(names[1]))
    return p.withColumn("balance", F.col(names[0]) - F.col(names[1]))
