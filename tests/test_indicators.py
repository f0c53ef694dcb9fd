"""Indicators, worker statistics and trade mirrors on small tables made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from tessella.plans import series, sheets, trade, workers


SQL_CHECKED = [
               (workers, "multiple_jobs_per_worker"), (workers, "worker_industry_moves"), (trade, "mirror_trade_gaps"), (sheets, "covered_year_growth")]


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


CODES = "cnae_2_subclasse string, relacao_cultura string, siic_dominio string"


def test_jobs_per_worker(spark):
    # Made-up register numbers; the first is written with and without its leading zero.
    jobs = [(2020, "01234567890")] * 2 + [(2020, "1234567890"), (2020, "5"), (2020, "6"), (2020, None), (2021, "5"), (2021, "123456789012")]
    table = spark.createDataFrame(jobs, "year int, worker_number string")
    salted = lambda salt: rows(workers.jobs_per_worker(workers.worker_rows(table, spark.createDataFrame([(salt,)], "salt string"))), "year", "jobs_held")
    got = salted("one")
    assert got == salted("another") == [(2020, 1, 2, 200 / 3, 100.0), (2020, 3, 1, 100 / 3, 100 / 3), (2021, 1, 2, 100.0, 100.0)]
    assert [sum(held * n for year, held, n, *_ in got if year == y) for y in (2020, 2021)] == [5, 2]


def test_worker_moves(spark):
    jobs = [(2018, "z", True, 1.0),
            (2020, "a", True, 100.0), (2020, "a", False, 100.0), (2021, "a", False, 300.0),    # leaves, pay +50%
            (2020, "b", True, 100.0), (2021, "b", False, 110.0), (2022, "b", True, None),      # leaves, +10%, returns without pay
            (2020, "c", False, 10.0), (2022, "c", False, 20.0),                                # absent in between
            (2021, "d", True, 0.0), (2022, "d", True, 5.0)]
    got = workers.move_summary(workers.yearly_moves(spark.createDataFrame(jobs, "year int, worker string, cultural boolean, pay double")))
    rounded = {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows(got)}
    assert rounded == {(2020, "cultural", "other", 2, 100.0, 30.0), (2020, "other", "absent", 1, 100.0, None), (2020, "absent", "cultural", 1, 100.0, None),
                       (2021, "other", "absent", 1, 50.0, None), (2021, "other", "cultural", 1, 50.0, None), (2021, "absent", "other", 1, 100.0, None),
                       (2021, "cultural", "cultural", 1, 100.0, None)}


def test_register_numbers_stay_out_of_results_and_plans(spark, sf0001):
    for job in (workers.multiple_jobs_per_worker, workers.worker_industry_moves):
        result = job(spark, sf0001)
        assert result.count() and "worker" not in " ".join(result.columns).replace("n_workers", "").replace("pct_workers", "")


TRADE = "year long, economy string, partner string, flow string, product string, value_usd_millions double, share_of_world_pct double"


def test_mirror_gaps(spark):
    data = [(2020, "001", "002", "02", "P", 5.0, 1.0), (2020, "001", "002", "02", "P", 5.0, 1.0), (2020, "001", "002", "02", "P", 5.0, 2.0),
            (2020, "002", "001", "01", "P", 12.0, None), (2020, "002", "001", "02", "P", None, None), (2020, "001", "0000", "02", "P", 9.0, None),
            (2021, "002", "001", "01", "P", 3.0, None), (2020, "001", "001", "01", "Q", 1.0, None)]
    assert set(rows(trade.mirror_gaps(spark.createDataFrame(data, TRADE)))) == {
        (2020, "001", "002", "P", 10.0, 12.0, 2.0, "both"), (2020, "002", "001", "P", None, None, None, "exporter"),
        (2021, "001", "002", "P", None, 3.0, None, "importer"), (2020, "001", "001", "Q", None, 1.0, None, "importer")}


def test_only_wanted_years_are_read(spark, sf0001):
    wanted = trade.mirror_trade_gaps(spark, sf0001, years=[2019, 2020])
    assert {r["year"] for r in wanted.select("year").distinct().collect()} == {2019, 2020}
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [year" in plan
    assert len({f for f in trade.read_trade_years(spark, trade.export_trade_years(spark, sf0001), [2020]).inputFiles()}) >= 1


def test_growth_between_covered_years_only(spark):
    block = lambda year, *values, sheet="S": [("f", None, sheet, "imports", "group", year, v) for v in values]
    data = (block(2015, 1.0, 1.0) + block(2016, 2.0, 1.0) + block(2017, 5.0, None) + block(2018, 4.0, 4.0) + block(2020, 8.0, 8.0)
            + block(2021, 0.0, 0.0) + block(2022, 1.0, 1.0) + block(2016, None, sheet="T") + [("f", None, "S", "imports", "total", 2015, 99.0)])
    got = sheets.covered_growth(spark.createDataFrame(data, "file string, member string, sheet string, flow string, level string, year int, value double"))
    assert rows(got.select("sheet", "year", "n_groups", "n_reported", "fully_covered", "total", "growth_pct"), "sheet", "year") == [
        ("S", 2015, 2, 2, True, 2.0, None), ("S", 2016, 2, 2, True, 3.0, 50.0), ("S", 2017, 2, 1, False, 5.0, None), ("S", 2018, 2, 2, True, 8.0, None),
        ("S", 2020, 2, 2, True, 16.0, None), ("S", 2021, 2, 2, True, 0.0, -100.0), ("S", 2022, 2, 2, True, 2.0, None), ("T", 2016, 1, 0, False, None, None)]


def test_revisions_between_saved_responses(spark, tmp_path):
    from tessella.sources.feeds import EmptyResponseError
    save = lambda name, *points: (tmp_path / name).write_text(json.dumps([{"data": d, "valor": v} for d, v in points]))
    save("433_2024-02-01.json", ("01/01/2024", "0,50"), ("01/12/2023", "2"), ("01/11/2023", "-"), ("12/2023", "1"))
    save("433_2024-03-01.json", ("01/01/2024", "-0,25"), ("01/12/2023", "2"), ("01/11/2023", "3"), ("01/02/2024", "1"))
    save("433_2024-04-01.json", ("01/01/2024", "-0,50"))
    save("7_2024-04-01.json", ("01/01/2024", "0"))
    save("7_2024-05-01.json", ("01/01/2024", "4"))
    got = series.series_revision_history(spark, str(tmp_path)).withColumn("date", F.col("date").cast("string"))
    assert rows(got, "series_code", "date") == [(7, "2024-01-01", 2, 0.0, 4.0, None), (433, "2023-11-01", 2, None, 3.0, None), (433, "2023-12-01", 2, 2.0, 2.0, 0.0),
                                               (433, "2024-01-01", 3, 0.5, -0.5, -200.0)]
    save("8_2024-05-01.json")
    with pytest.raises(EmptyResponseError, match="8_2024-05-01.json"):
        series.series_revision_history(spark, str(tmp_path))


def test_a_wrong_balance_is_reported_with_its_key(spark):
    from tessella.plans.segments import segment_balances
    cell = lambda segment, **flows: [(2020, segment, "current", flow, v, False) for flow, v in flows.items()]
    data = cell("books", exports=5.0, imports=3.0, balance=2.0) + cell("film", exports=5.0, imports=3.0, balance=2.5) + cell("art", exports=5.0, imports=3.0, balance=None)
    got = segment_balances(spark.createDataFrame(data + [(2020, "rest", "current", "exports", 1.0, True)],
                                                 "year long, segment string, price_basis string, flow string, value double, is_derived boolean"))
    assert rows(got.select("segment", "gap", "passed"), "segment") == [("art", None, False), ("books", 0.0, True), ("film", 0.5, False)]


def test_both_rows_of_a_differing_parent_are_compared(spark):
    cell = lambda product, value, share: (2020, "001", "0000", "01", product, value, share)
    data = spark.createDataFrame([cell("CER020", 3.0, 1.0), cell("CER020", 4.0, 1.0), cell("CER021", 3.0, None)], TRADE)
    got = trade.hierarchy_gaps(data, trade.PRODUCT_TREE, ["year", "economy", "partner", "flow"], "product", "value_usd_millions")
    assert rows(got.select("parent_value", "gap", "passed"), "parent_value") == [(3.0, 0.0, True), (4.0, 1.0, False)]


def test_first_keyword_names_a_workbook(spark):
    from tessella.plans.registers import WORKBOOK_KINDS
    from tessella.sources.workbooks import keyword_tag
    paths = ["x/Tab 2020/Cuadro.xlsx", "Tab 2020.xlsx", "2020.xlsx", "tab.xlsx", None]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, path string")
    assert rows(table.select("i", keyword_tag("path", WORKBOOK_KINDS)), "i") == [(0, "area"), (1, "rank"), (2, "year"), (3, None), (4, None)]


def test_a_finished_refresh_reads_no_jobs(spark, tmp_path):
    from tessella.plans.microdata import refresh_years
    built = []

    def build(years):
        built.append(years)
        return spark.createDataFrame([(y, y * 1.5) for y in years if y != 2021], "year int, value double")
    outputs = {"one": build, "two": build}
    assert refresh_years(str(tmp_path), outputs, [2020, 2021]) == [2020, 2021] and len(built) == 2
    assert refresh_years(str(tmp_path), outputs, [2020, 2021]) == [] and len(built) == 2
    assert refresh_years(str(tmp_path), outputs, [2020, 2021, 2022]) == [2022]
    assert refresh_years(str(tmp_path), {"one": lambda years: build([2021])}, [2020], refresh=True) == [2020]
    assert {r["year"] for r in spark.read.parquet(f"{tmp_path}/one").collect()} == {2022}    # 2020 was replaced by no rows
