import os

from pyspark.sql import functions as F

import tessella.plans.microdata as micro
from compare import assert_matches_sql, sql_file


def test_panel_matches_sql(spark, sf001):
    df = micro.employment_panel(spark, sf001)
    assert_matches_sql(df, sql_file(micro.__file__, "employment_panel.sql"), sf001)


def test_panel_on_odd_rows(spark, odd):
    df = micro.employment_panel(spark, odd)
    assert_matches_sql(df, sql_file(micro.__file__, "employment_panel.sql"), odd)


def test_panel_with_hot_groups_split(spark, sf001):
    # A low bound sends the largest groups through the distributed median path.
    df = micro.build_panel(*micro.read_microdata(spark, sf001))
    assert_matches_sql(df, sql_file(micro.__file__, "employment_panel.sql"), sf001)


def test_panel_on_odd_rows_with_hot_groups_split(spark, odd):
    df = micro.build_panel(*micro.read_microdata(spark, odd))
    assert_matches_sql(df, sql_file(micro.__file__, "employment_panel.sql"), odd)
