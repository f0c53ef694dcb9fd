"""Saved time-series responses: tidy monthly series, chained price indexes,
annual means, growth, gap checks and deflation factors.

Saved responses repeat a month when it was revised; the tidy table keeps the
latest capture of each month. Values use a decimal comma. Every window is
partitioned by series.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.numbers import decimal_comma_number
from tessella.functions.periods import dmy_date
from tessella.operators.aggregates import annual_mean, series_summary as summarise
from tessella.operators.joins import rebase_factors
from tessella.operators.windows import chain_index, yoy_growth
from tessella.session import read_table

log = logging.getLogger(__name__)

# The monthly consumer-price change series used for deflation, and the default base year.
CPI_SERIES = 433
BASE_YEAR = 2024

TIDY_COLUMNS = ["series_code", "series_name", "unit", "date", "year", "month", "value", "captured_on"]


class EmptySeriesError(RuntimeError):
    """A series yields no usable rows."""


def three_part(text) -> "F.Column":
    return F.size(F.split(F.trim(F.col(text) if isinstance(text, str) else text), "/")) == 3


def dropped_dates_report(points: DataFrame) -> DataFrame:
    """Per series: saved points, and points dropped for a date without three parts."""
    return points.groupBy("series_code").agg(F.count(F.lit(1)).alias("n_points"),
                                             F.count_if(~three_part("data")).alias("n_dropped"))


def tidy_series(points: DataFrame, strict: bool = True, check: bool = True) -> DataFrame:
    """One row per (series, month date), the latest capture winning.

    Rows whose date lacks three ``/`` parts are dropped; with ``strict`` an
    impossible three-part date fails the job. With ``check`` a series left
    without rows fails the job (a small aggregate, run eagerly).
    """
    kept = points.where(three_part("data")).withColumn("date", dmy_date("data", strict=strict))
    if check:
        empty = [r["series_code"] for r in dropped_dates_report(points)
                 .where(F.col("n_points") == F.col("n_dropped")).collect()]
        if empty:
            raise EmptySeriesError(f"series without rows: {sorted(empty)}")
    # The largest (capture date, name, value) wins: the latest capture, and a
    # fixed choice should two spellings of one date share a capture date.
    latest = kept.groupBy("series_code", "date").agg(F.max(F.struct(
        F.col("captured_on"), F.col("series_name"), decimal_comma_number("valor").alias("value"))).alias("r"))
    unit = F.when(F.col("r.series_name").contains("USD million"), F.lit("usd_million")).otherwise(F.lit("pct_change"))
    return latest.select("series_code", F.col("r.series_name").alias("series_name"), unit.alias("unit"), "date",
                         F.year("date").alias("year"), F.month("date").alias("month"),
                         F.col("r.value").alias("value"), F.col("r.captured_on").alias("captured_on"))


def read_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    return tidy_series(read_table(spark, data_dir, "series_points"))


def monthly_series_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidy monthly table, stored with its report of points dropped for a two-part date, and read back."""
    from tessella.session import scratch_location
    from tessella.sinks.parquet import write_parquet
    points = read_table(spark, data_dir, "series_points")
    target = scratch_location(spark, "monthly_series")
    dropped_dates_report(points).write.parquet(f"{target}/dropped_dates")
    empty = spark.read.parquet(f"{target}/dropped_dates").where("n_dropped = n_points").limit(100).collect()
    if empty:
        raise EmptySeriesError(f"series without rows: {sorted(r['series_code'] for r in empty)}")
    write_parquet(tidy_series(points, check=False), f"{target}/points", order=["series_code", "date"])
    return spark.read.parquet(f"{target}/points").select(*TIDY_COLUMNS)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, first and last year, latest date and its value."""
    return summarise(read_tidy(spark, data_dir), "series_code", "date", "value")


def chained_indexes(tidy: DataFrame) -> DataFrame:
    """Chained index levels of every percentage-change series."""
    pct = tidy.where(F.col("unit") == "pct_change")
    return chain_index(pct, ["series_code"], "date", "value").select("series_code", "date", "value", "index")


def chained_price_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return chained_indexes(read_tidy(spark, data_dir))


def series_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year means with the months they rest on."""
    return annual_mean(read_tidy(spark, data_dir), ["series_code"], "date", "value")


def series_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth of annual totals of the US-dollar series."""
    usd = read_tidy(spark, data_dir).where(F.col("unit") == "usd_million")
    totals = usd.groupBy("series_code", "year").agg(F.sum("value").alias("total"))
    return yoy_growth(totals, ["series_code"], "year", "total")


def series_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series should cover an unbroken run of months; lists the gaps."""
    months = read_tidy(spark, data_dir).select("series_code", F.trunc("date", "month").alias("m"))
    per = months.groupBy("series_code").agg(F.min("m").alias("first_date"), F.max("m").alias("last_date"),
                                            F.count_distinct("m").alias("observed"),
                                            F.collect_set("m").alias("_have"))
    span = F.sequence("first_date", "last_date", F.expr("INTERVAL 1 MONTH"))
    missing = F.array_sort(F.array_except(span, "_have"))
    return per.select("series_code", "first_date", "last_date", F.size(span).cast("long").alias("expected"),
                      "observed", missing.alias("missing"), (F.size(missing) == 0).alias("passed"))


def index_annual_means(tidy: DataFrame) -> DataFrame:
    """Annual means of the chained index of each percentage-change series (non-NULL levels)."""
    idx = chained_indexes(tidy)
    return idx.groupBy("series_code", F.year("date").alias("year")).agg(F.avg("index").alias("index_mean"))


def cpi_factors(tidy: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Deflation factors of the consumer-price series: ``mean(base) / mean(year)``.

    A missing base year fails the job.
    """
    cpi = tidy.where(F.col("series_code") == CPI_SERIES)
    means = index_annual_means(cpi)
    if means.where(F.col("year") == base_year).isEmpty():
        raise EmptySeriesError(f"series {CPI_SERIES} has no year {base_year}")
    return rebase_factors(means, "year", "index_mean", base_year, by=["series_code"], strict=True).select(
        "year", "index_mean", "factor")


def cpi_deflators(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpi_factors(read_tidy(spark, data_dir))


def rebased_index(spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Every percentage-change series' annual index mean rebased to ``base_year``.

    Series lacking the base year get NULL factors (reported, not an error),
    except the consumer-price series, whose missing base year fails the job.
    """
    tidy = read_tidy(spark, data_dir)
    means = index_annual_means(tidy)
    if means.where((F.col("series_code") == CPI_SERIES) & (F.col("year") == base_year)).isEmpty():
        raise EmptySeriesError(f"series {CPI_SERIES} has no year {base_year}")
    return rebase_factors(means, "year", "index_mean", base_year, by=["series_code"], strict=False).select(
        "series_code", "year", "index_mean", "factor")


def revision_history(points: DataFrame) -> DataFrame:
    """First and latest value of every month that at least two saved responses hold, and the change in percent.

    ``points`` has ``series_code``, ``captured_on``, ``data`` and ``valor``. A value that is
    unreadable in the first or latest response is NULL, never taken from another one.
    """
    read = points.where(three_part("data")).select(
        "series_code", dmy_date("data").alias("date"), F.struct("captured_on", decimal_comma_number("valor").alias("value")).alias("r"))
    per = read.groupBy("series_code", "date").agg(
        F.count_distinct("r.captured_on").alias("n_captures"), F.min("r").getField("value").alias("first_value"),
        F.max("r").getField("value").alias("latest_value"))
    change = F.lit(100.0) * (F.col("latest_value") - F.col("first_value")) / F.nullif(F.abs("first_value"), F.lit(0.0))
    return per.where("n_captures > 1").withColumn("revision_pct", change)


def series_revision_history(spark: SparkSession, responses: str) -> DataFrame:
    """How monthly figures were revised between the saved responses in the folder ``responses``."""
    from tessella.sources.feeds import read_saved_series
    return revision_history(read_saved_series(spark, responses))


def series_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: unreadable dates and values, revised dates and changed revisions."""
    points = read_table(spark, data_dir, "series_points").withColumn("_v", decimal_comma_number("valor"))
    per_date = points.groupBy("series_code", "data").agg(
        F.count_distinct("captured_on").alias("_caps"),
        F.count_distinct(F.coalesce(F.col("_v").cast("string"), F.lit("<null>"))).alias("_vals"))
    revised = per_date.groupBy("series_code").agg(F.count_if(F.col("_caps") > 1).alias("n_revised"),
                                                  F.count_if((F.col("_caps") > 1) & (F.col("_vals") > 1))
                                                  .alias("n_changed"))
    base = points.groupBy("series_code").agg(F.count(F.lit(1)).alias("n_points"),
                                             F.count_if(~three_part("data")).alias("n_bad_date"),
                                             F.count_if(F.col("_v").isNull()).alias("n_null_value"))
    return base.join(revised, "series_code", "left").select(
        "series_code", "n_points", "n_bad_date", "n_null_value", "n_revised", "n_changed")


def exchange_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per currency and year, primary first, with its source."""
    from tessella.operators.joins import merge_rates
    rates = read_table(spark, data_dir, "fx_rates")
    return merge_rates(rates, ["currency", "year"]).select("currency", "year", "rate", "source")


def panel_constant_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employment panel with constant-price pay medians, written to a new table."""
    from tessella.operators.joins import deflate_columns
    from tessella.plans.microdata import employment_panel
    from tessella.session import scratch_location
    from tessella.sinks.parquet import write_partitioned
    panel = employment_panel(spark, data_dir)
    factors = cpi_factors(read_tidy(spark, data_dir))
    deflated = deflate_columns(panel, factors, "year", ["median_pay", "median_pay_december"], "_ipca")
    target = scratch_location(spark, "panel_constant_prices")
    write_partitioned(deflated, target, ["year"], cluster=True)
    back = spark.read.parquet(target)
    return back.select(F.col("year").cast("int"), "state", "municipality", "class_code", "median_pay",
                       "median_pay_december", "median_pay_ipca", "median_pay_december_ipca")
