"""Plan checks: built-in expressions only, broadcast code lists, pushed filters."""

import pytest

import tessella.plans.crosswalk as crosswalk
import tessella.plans.microdata as microdata
import tessella.plans.records as records
import tessella.plans.series as series
import tessella.plans.sheets as sheets
import tessella.plans.trade as trade

# Physical operators that run Python on the executors.
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [(microdata, "cut_quality_report"), (microdata, "pay_medians_by_state"), (microdata, "workforce_shares"),
        (microdata, "categorical_value_counts"), (series, "chained_price_indexes"), (series, "rebased_index"),
        (trade, "partner_shares"), (trade, "trade_hierarchy_check"), (trade, "top_export_partners"),
        (records, "project_sponsor_edges"), (records, "project_record_profile"),
        (crosswalk, "trade_by_spine_domain"), (sheets, "area_blocks_hierarchy_check"),
        (sheets, "value_reliability_pairs"), (sheets, "ranked_destinations")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_in_plan(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_slugs_run_python_in_arrow_batches(spark, sf0001):
    plan = _plan(sheets.label_slugs(spark, sf0001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_code_lists_are_broadcast_and_scans_pruned(spark, sf0001):
    plan = _plan(microdata.cut_quality_report(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "PushedFilters: [IsNotNull(relacao_cultura), EqualTo(relacao_cultura,direct)" in plan
    jobs_scan = [line for line in plan.splitlines() if "jobs_raw.parquet" in line][0]
    assert "valor_remuneracao_media" not in jobs_scan and "cnae_2_subclasse" in jobs_scan
