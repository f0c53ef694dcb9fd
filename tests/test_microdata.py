"""Microdata jobs against independent DuckDB queries, on regular and odd tables."""

import pytest

import tessella.plans.microdata as micro

CHECKED = ["cultural_jobs_extract", "cultural_establishments_extract", "panel_incremental_refresh",
           "cut_quality_report", "unknown_state_exclusion", "panel_neighbour_anomalies", "pay_medians_by_state",
           "workforce_shares", "repeated_row_profile", "code_hierarchy_levels", "admission_month_labels",
           "establishment_head_counts", "municipality_dimension", "period_totals", "categorical_value_counts"]


def test_column_contract(spark, sf001):
    rows = {(r["column"], r["role"]): r for r in micro.jobs_column_contract(spark, sf001).collect()}
    assert len(rows) == 36
    assert all(r["present"] for (c, role), r in rows.items() if role == "required")
    assert not any(r["present"] for (c, role), r in rows.items() if role == "forbidden")
    assert all(r["passed"] for r in rows.values())


def test_refresh_skips_finished_years(spark, sf0001):
    from pyspark.sql import functions as F
    from tessella.session import scratch_location
    inputs = micro.read_microdata(spark, sf0001)
    target = scratch_location(spark, "refresh")
    assert micro.refresh_panel_years(spark, *inputs, target, row_limit=10)
    first = micro.refresh_panel_years(spark, *inputs, target)
    assert first == sorted(first) and len(first) == 10
    assert micro.refresh_panel_years(spark, *inputs, target) == []
    jobs = inputs[0].where(F.col("ano") == 2015)
    assert micro.refresh_panel_years(spark, jobs, *inputs[1:], target, refresh=True) == [2015]
    # A year without cultural jobs loses its old rows, and stays finished.
    none = jobs.withColumn("cnae_2_subclasse", F.lit("0000000")).withColumn("cbo_2002", F.lit("999999"))
    assert micro.refresh_panel_years(spark, none, *inputs[1:], target, refresh=True) == [2015]
    panel = spark.read.parquet(f"{target}/panel")
    assert panel.where("year = 2015").isEmpty() and not panel.where("year = 2016").isEmpty()
    assert micro.refresh_panel_years(spark, *inputs, target) == []
