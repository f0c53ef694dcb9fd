"""Properties of the microdata jobs: cut identities, independence from
partitioning, and quality checks that fail on seeded defects."""

import pytest
from pyspark.sql import functions as F

import tessella.plans.microdata as micro
from tessella.operators.quality import CheckFailed, check_rerun, require_passed


def test_cuts_add_up(spark, sf001):
    report = {r["year"]: r for r in micro.cut_quality_report(spark, sf001).collect()}
    jobs, _, industries, occupations = micro.read_microdata(spark, sf001)
    either = {r["year"]: r["count"] for r in
              micro.build_job_extract(jobs, industries, occupations).groupBy("year").count().collect()}
    for year, r in report.items():
        assert r["n_cut_a"] + r["n_cut_b"] - r["n_both"] == either.get(year, 0)
    panel = micro.build_panel(jobs, *micro.read_microdata(spark, sf001)[1:])
    per_year = {r["year"]: r["n"] for r in panel.groupBy("year").agg(F.sum("n_jobs").alias("n")).collect()}
    assert per_year == {y: r["n_cut_a"] for y, r in report.items() if r["n_cut_a"]}


def test_panel_does_not_depend_on_partitioning(spark, odd):
    jobs, est, industries, occupations = micro.read_microdata(spark, odd)
    first = micro.build_panel(jobs, est, industries, occupations)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        second = micro.build_panel(jobs.repartition(7, "sexo"), est.repartition(5), industries.repartition(2),
                                   occupations)
        r = check_rerun(first, second).first()
    finally:
        spark.conf.set(key, before)
    assert r["passed"] and r["rows_first"] == r["rows_second"] > 0


def _failed_checks(panel, n_cut_a):
    with pytest.raises(CheckFailed) as info:
        require_passed(micro.panel_quality_report(panel, n_cut_a), "panel checks")
    return {c for c in ["shares_in_unit_range", "cut_b_within_jobs", "jobs_positive", "unique_key", "jobs_add_up"]
            if f"'check': '{c}'" in str(info.value)}


def test_every_panel_check_fails_on_a_seeded_defect(spark, sf0001):
    jobs, est, industries, occupations = micro.read_microdata(spark, sf0001)
    panel = micro.build_panel(jobs, est, industries, occupations).cache()
    n = panel.agg(F.sum("n_jobs")).first()[0]
    require_passed(micro.panel_quality_report(panel, n), "panel checks")
    one = panel.limit(1)
    assert _failed_checks(panel.unionByName(one), n + one.first()["n_jobs"]) == {"unique_key"}
    assert _failed_checks(panel, n + 1) == {"jobs_add_up"}
    assert "shares_in_unit_range" in _failed_checks(panel.withColumn("share_women", F.lit(1.5)), n)
    assert "cut_b_within_jobs" in _failed_checks(panel.withColumn("n_jobs_cut_b", F.col("n_jobs") + 1), n)
    zero = panel.withColumn("n_jobs", F.lit(0).cast("long"))
    assert "jobs_positive" in _failed_checks(zero, 0)
    panel.unpersist()
