"""Trade jobs against independent DuckDB queries."""

import pytest

import tessella.plans.trade as trade

CHECKED = ["analyst_filtered_scan", "trade_year_export", "trade_balance", "trade_concentration", "partner_shares",
           "world_trade_growth", "trade_hierarchy_check", "top_export_partners", "product_slice_totals",
           "world_total_reconciliation", "trade_grain_duplicates", "other_goods_component",
           "comparable_world_series", "smallest_share_note"]


def test_scan_pushes_filters_and_prunes(spark, sf001):
    df = trade.analyst_filtered_scan(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product), IsNotNull(flow_label), EqualTo(product,CER000)" in plan
    assert "ReadSchema: struct<year:bigint,economy:string,partner:string,flow:string,flow_label:string," in plan


def test_analyst_scan_quotes_names_exactly(spark):
    from tessella.session import scratch_location
    path = scratch_location(spark, "analyst_table")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        spark.createDataFrame([("BRA", "Brazil", 2020, 1.0, 7), ("ARG", "Argentina", 2020, 2.0, 8),
                               ("BRA", "Brazil", 2021, 3.0, 9)],
                              "`Economy Code` string, `Economy Label` string, Year int, value double, year int"
                              ).write.parquet(path)
        df = trade.analyst_scan(spark, path, ["Economy Label", "Year", "value"], {"Economy Code": "BRA", "Year": 2020})
        assert df.columns == ["Economy Label", "Year", "value"]
        assert [tuple(r) for r in df.collect()] == [("Brazil", 2020, 1.0)]
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
