"""Publishing jobs: oracles, snapshots, provenance and schema evolution."""

import pytest
from pyspark.sql import functions as F

import tessella.plans.publishing as publishing

CHECKED = ["rerun_identity_check", "dated_panel_snapshots", "benchmark_comparison", "segment_share_allocation"]


def test_rerun_check_sees_a_defect(spark):
    from tessella.operators.quality import check_rerun
    a = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, None)], "k int, v double")
    b = spark.createDataFrame([(1, 1.0), (2, None), (3, 0.5)], "k int, v double")
    r = check_rerun(a, b).first()
    assert (r["rows_first"], r["rows_second"], r["only_in_first"], r["only_in_second"], r["passed"]) == (3, 3, 1, 1, False)


def test_snapshots_keep_history(spark, sf0001):
    from tessella.session import scratch_location
    root = scratch_location(spark, "snapshots")
    first = publishing.dated_panel_snapshots(spark, sf0001, "2024-12-31", root).count()
    publishing.dated_panel_snapshots(spark, sf0001, "2025-01-01", root)
    again = publishing.dated_panel_snapshots(spark, sf0001, "2025-01-01", root).count()
    dates = {r[0].isoformat(): r[1] for r in spark.read.parquet(root).groupBy("snapshot_date").count().collect()}
    assert dates == {"2024-12-31": first, "2025-01-01": again}


def test_provenance_records(spark, sf0001):
    rows = {r["table"]: r for r in publishing.provenance_manifest(spark, sf0001).collect()}
    assert set(rows) == {"trade_flows", "area_flow_blocks", "monthly_series"}
    trade = rows["trade_flows"]
    assert trade["rows"] == spark.read.parquet(f"{sf0001}/trade_flows.parquet").count()
    assert all(len(s["sha256"]) == 64 for s in trade["sources"])
    assert trade["grain"] == ["year", "economy", "partner", "flow", "product"]


def test_pseudonymise_stable_and_redacted(spark):
    # Made-up identifiers and salt for the test.
    df = spark.createDataFrame([(2019, "123"), (2020, "00000000123"), (2020, "456")], "year int, pis string")
    out = publishing.pseudonymise(df, "pis", spark.createDataFrame([("made-up-salt",)], "salt string"), out="key")
    keys = [r["key"] for r in out.orderBy("year", "pis").collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2] and len(keys[0]) == 16
    import hashlib
    assert keys[0] == hashlib.sha256(b"made-up-salt00000000123").hexdigest()[:16]
    plan = out._jdf.queryExecution().toString()
    assert "made-up-salt" not in plan


def test_schema_drift_fails_then_evolves(spark, sf0001):
    from tessella.session import read_table, scratch_location
    from tessella.sinks.schema import SchemaDriftError, current_version, store_with_schema_check, versions
    jobs = read_table(spark, sf0001, "jobs_raw").select("ano", "sigla_uf", "idade")
    root = scratch_location(spark, "versions")
    store_with_schema_check(spark, jobs.where("ano <= 2016").drop("idade"), root, ["ano"])
    with pytest.raises(SchemaDriftError, match="idade"):
        store_with_schema_check(spark, jobs.where("ano > 2016"), root, ["ano"])
    report = store_with_schema_check(spark, jobs.where("ano > 2016"), root, ["ano"], on_drift="evolve")
    assert report["action"] == "evolved" and versions(spark, root) == [1, 2]
    cur = current_version(spark, root)
    assert cur.count() == jobs.count()
    assert cur.where("ano <= 2016 AND idade IS NOT NULL").count() == 0
    assert current_version(spark, root, 1).count() == jobs.where("ano <= 2016").count()
    assert spark.read.parquet(f"{root}/version=2").where("ano <= 2016").isEmpty()  # history is not rewritten


def test_schema_evolution_replaces_and_keeps_partitions(spark):
    from tessella.session import scratch_location
    from tessella.sinks.schema import current_version, store_with_schema_check
    root = scratch_location(spark, "versions")
    for rows, schema in [([(1, "a", 2015), (2, "b", 2016)], "id int, old string, ano int"),
                         ([(3, 0.5, 2016)], "id int, new double, ano int"),
                         ([(4, "c", 1.5, 2017)], "id int, old string, new double, ano int")]:
        store_with_schema_check(spark, spark.createDataFrame(rows, schema), root, ["ano"], on_drift="evolve")
    now = current_version(spark, root).select("id", "old", "new", "ano").orderBy("id").collect()
    assert [tuple(r) for r in now] == [(1, "a", None, 2015), (3, None, 0.5, 2016), (4, "c", 1.5, 2017)]
    assert {r["id"] for r in current_version(spark, root, 1).collect()} == {1, 2}


def test_intermediates_are_removed_after_publishing(spark, sf0001):
    import os

    from tessella.plans.microdata import employment_panel
    from tessella.session import intermediates, materialize, shared_root
    with intermediates(spark):
        t = materialize(spark.range(5), "scratch_table")
        folder = os.path.dirname(t.inputFiles()[0].removeprefix("file:"))
        assert t.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)
    root = shared_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    panel = employment_panel(spark, sf0001)
    assert panel.count() > 0
    made = set(os.listdir(root)) - before
    assert [m for m in made if m.startswith("employment_panel-")] and not [
        m for m in made if m.startswith(("panel_cut_a_rows-", "panel_checked-", "panel_counts-"))]
