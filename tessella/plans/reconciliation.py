"""The published employment panel set against the microdata it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators.quality import require_passed
from tessella.operators.sets import stack_sources
from tessella.plans.microdata import cut_a_establishments, flag_cuts, publish_panel, read_microdata, with_codes
from tessella.session import materialize, scratch_location

# Measure -> column of the panel.
MEASURES = {"jobs": "n_jobs", "jobs_cut_b": "n_jobs_cut_b", "establishments": "n_establishments"}


def reconcile(panel: DataFrame, jobs: DataFrame, establishments: DataFrame, industries: DataFrame, occupations: DataFrame) -> DataFrame:
    """Panel totals beside microdata counts per year, state and measure; the difference is reported, never spread."""
    keys = ["year", "state"]
    cut_a = flag_cuts(with_codes(jobs), industries, occupations).where("is_cut_a")
    counted = cut_a.groupBy(F.col("ano").cast("int").alias("year"), F.col("sigla_uf").alias("state")).agg(
        F.count("*").alias("jobs"), F.count_if("is_cut_b").alias("jobs_cut_b"))
    places = cut_a_establishments(establishments, industries).groupBy(*keys).agg(F.count("*").alias("establishments"))
    published = panel.groupBy(*keys).agg(*(F.sum(c).alias(f"panel_{m}") for m, c in MEASURES.items()))
    totals = stack_sources({"jobs": counted, "establishments": places, "panel": published}).groupBy(*keys).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for m in MEASURES for c in (m, f"panel_{m}")))
    long = totals.select(*keys, F.inline(F.array(*(F.struct(
        F.lit(m).alias("measure"), F.col(f"panel_{m}").alias("panel_total"), F.col(m).alias("microdata_total")) for m in MEASURES))))
    residual = F.col("microdata_total") - F.col("panel_total")
    return long.where("microdata_total > 0").withColumns({
        "residual": residual, "residual_pct": F.lit(100.0) * residual / F.col("microdata_total"), "passed": residual == 0})


def require_jobs_add_up(report: DataFrame) -> None:
    """Stop the release if a job total differs, naming years and states. Establishments without jobs have no panel row, so theirs may."""
    require_passed(report.where("measure <> 'establishments' and not passed").select("year", "state", "measure", "residual", "passed"),
                   "panel against microdata")


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the employment panel, read it back, and check that it adds up to the microdata by year and state."""
    tables = read_microdata(spark, data_dir)
    report = materialize(reconcile(publish_panel(spark, *tables, scratch_location(spark, "employment_panel")), *tables), "panel_reconciliation")
    require_jobs_add_up(report)
    return report
