"""Series and price jobs against independent DuckDB queries."""

import pytest
from pyspark.sql import functions as F

import tessella.plans.series as series

CHECKED = ["monthly_series_tidy", "series_summary", "chained_price_indexes", "series_annual_means",
           "series_yoy_growth", "series_period_check", "cpi_deflators", "rebased_index",
           "series_validity_report", "exchange_rate_table"]


def test_chain_index_by_hand(spark):
    from tessella.operators.windows import chain_index
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, 20.0), (1, 3, -10.0), (2, 1, 5.0), (2, 2, None), (2, 3, 1.0)],
                               "s int, t int, pct double")
    got = {(r["s"], r["t"]): r["index"] for r in chain_index(df, ["s"], "t", "pct").collect()}
    assert got[(1, 1)] == pytest.approx(110.0) and got[(1, 2)] == pytest.approx(132.0)
    assert got[(1, 3)] == pytest.approx(118.8)
    assert got[(2, 1)] == pytest.approx(105.0) and got[(2, 2)] is None and got[(2, 3)] is None


def test_base_year_factor_is_one(spark, sf001):
    rows = {r["year"]: r["factor"] for r in series.cpi_deflators(spark, sf001).collect()}
    assert rows[2024] == 1.0


def test_missing_base_year_fails(spark, sf001):
    tidy = series.read_tidy(spark, sf001)
    with pytest.raises(Exception, match="series 433 has no year 1990"):
        series.cpi_factors(tidy, base_year=1990).collect()


def test_impossible_date_fails(spark):
    from tessella.plans.series import tidy_series
    pts = spark.createDataFrame([(433, "x - monthly change (%)", "f", None, "31/02/2020", "0,5")],
                                "series_code long, series_name string, source_file string, captured_on date, "
                                "data string, valor string")
    with pytest.raises(Exception, match="impossible date"):
        tidy_series(pts).collect()


def test_series_without_rows_fails(spark):
    from tessella.plans.series import EmptySeriesError, tidy_series
    pts = spark.createDataFrame([(7, "x (USD million)", "f", None, "05/2020", "1,0")],
                                "series_code long, series_name string, source_file string, captured_on date, "
                                "data string, valor string")
    with pytest.raises(EmptySeriesError):
        tidy_series(pts)


def test_tidy_job_fails_on_a_series_without_rows(spark):
    from tessella.plans.series import EmptySeriesError, monthly_series_tidy
    from tessella.session import scratch_location
    root = scratch_location(spark, "series_input")
    pts = spark.createDataFrame([(7, "x (USD million)", "f", None, "05/2020", "1,0"),
                                 (8, "y (USD million)", "f", None, "01/05/2020", "2,5")],
                                "series_code long, series_name string, source_file string, captured_on date, "
                                "data string, valor string")
    pts.write.parquet(f"{root}/series_points.parquet")
    with pytest.raises(EmptySeriesError, match=r"\[7\]"):
        monthly_series_tidy(spark, root)


def test_decimal_comma_cases(spark):
    from tessella.functions.numbers import decimal_comma_number, thousands_comma_number
    df = spark.createDataFrame([("1 234,5",), ("1.234,5",), ("X",), ("1d",), ("-",), ("",), ("NaN",)], "t string")
    got = [r[0] for r in df.select(decimal_comma_number("t")).collect()]
    assert got == [1234.5, None, None, None, None, None, None]
    df2 = spark.createDataFrame([("1,234.5",), ("1,5",), ("n.d.",)], "t string")
    assert [r[0] for r in df2.select(thousands_comma_number("t")).collect()] == [1234.5, 15.0, None]
