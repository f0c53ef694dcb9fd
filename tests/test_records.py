"""JSON-lines records against independent DuckDB queries, plus edge cases."""

import pytest

import tessella.plans.records as records
from compare import assert_matches_sql, sql_file

CHECKED = ["project_records_table", "project_records_quarantine", "project_sponsor_edges", "project_record_profile"]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sf001, name):
    df = getattr(records, name)(spark, sf001)
    assert_matches_sql(df, sql_file(records.__file__, f"{name}.sql"), sf001)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(records, name)(spark, odd)
    assert_matches_sql(df, sql_file(records.__file__, f"{name}.sql"), odd)


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f.jsonl", i + 1, t) for i, t in enumerate(texts)],
                                 "record_id long, source_file string, line_no long, line string")


def test_edge_lines(spark):
    # Made-up project lines for the test.
    lines = _lines(spark, ['{"PRONAC": "01", "valor_solicitado": "1 234,5", "proponente": {"nome": "Ação"}}',
                           "   ", "", "{'PRONAC': '02'}", '{"PRONAC": "03"', "[1, 2]",
                           '{"PRONAC": 4, "valor_solicitado": 12, "valor_captado": "1.234,5"}'])
    rows = {r["record_id"]: r for r in records.records_table(lines).collect()}
    assert sorted(rows) == [0, 6]
    assert rows[0]["valor_solicitado"] == 1234.5 and rows[0]["proponente"] == '{"nome":"Ação"}'
    assert rows[6]["pronac"] == "4" and rows[6]["valor_solicitado"] == 12.0 and rows[6]["valor_captado"] is None
    bad = [r["line_no"] for r in records.quarantine(lines).collect()]
    assert sorted(bad) == [4, 5, 6]
    with pytest.raises(records.MalformedLineError, match="line 4 in f.jsonl"):
        records.require_well_formed(lines)


def test_strict_mode_stops_on_the_first_malformed_line(spark, sf001):
    bad = records.project_records_quarantine(spark, sf001).orderBy("source_file", "line_no").first()
    if bad is None:
        assert records.project_records_table(spark, sf001, strict=True).count() >= 0
        return
    with pytest.raises(records.MalformedLineError, match=f"line {bad['line_no']} in {bad['source_file']}"):
        records.project_records_table(spark, sf001, strict=True)


def test_a_repeated_key_counts_with_its_last_value(spark):
    # Made-up project lines for the test.
    lines = _lines(spark, ['{"PRONAC": "1", "PRONAC": "2", "valor_captado": 3, "valor_captado": 4}'])
    row = records.records_table(lines).first()
    assert (row["pronac"], row["valor_captado"]) == ("2", 4.0)


def test_table_stores_quarantine_and_report(spark, odd, tmp_path):
    n = records.project_records_table(spark, odd, out_dir=str(tmp_path / "records")).count()
    bad = spark.read.parquet(str(tmp_path / "records" / "quarantine"))
    report = spark.read.parquet(str(tmp_path / "records" / "report")).groupBy().sum("n_lines", "n_blank", "n_malformed").first()
    assert sorted(map(str, bad.collect())) == sorted(map(str, records.project_records_quarantine(spark, odd).collect()))
    assert report[0] == n + report[1] + report[2] and report[2] == bad.count()
