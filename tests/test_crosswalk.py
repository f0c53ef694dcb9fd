"""Crosswalk jobs against independent DuckDB queries."""

import pytest

import tessella.plans.crosswalk as crosswalk

CHECKED = ["crosswalk_bundles", "spine_coverage", "crosswalk_checks", "trade_by_spine_domain", "directory_link"]


def test_bundle_classes(spark):
    from tessella.operators.crosswalk import explode_bundles
    cw = spark.createDataFrame(
        [("spine", "D1", "Books"), ("spine", "D2", "Music"), ("a", "1", " Books ; Music/AVM"),
         ("a", "2", "Multiple domains (inseparable)"), ("a", "3", None), ("a", "4", "music")],
        "source_schema string, source_code string, spine_domain string")
    rows = {(r["source_code"], r["member_no"]): r for r in explode_bundles(cw).collect()}
    assert [rows[("1", i)]["member"] for i in (1, 2, 3)] == ["Books", "Music", "AVM"]
    assert [rows[("1", i)]["on_spine"] for i in (1, 2, 3)] == [True, True, False]
    assert rows[("2", 1)]["domain_kind"] == "inseparable" and rows[("2", 1)]["member"] is None
    assert rows[("3", 1)]["domain_kind"] == "none" and rows[("3", 1)]["on_spine"] is None
    assert rows[("4", 1)]["on_spine"] is False
