"""Sheet layouts absent from the shared tables, tested on small cell tables built here.

All cells below are made up for the tests.
"""

from pyspark.sql import functions as F

import tessella.plans.sheets as sheets
from tessella.operators.cells import extract_range, extract_record, unpivot_flow_rows, value_grade_pairs
from tessella.operators.windows import block_cutoff, section_fill

SCHEMA = ("file string, member string, sheet string, sheet_index int, row_index int, col_index int, kind string, "
          "num double, text string")


def cells(spark, rows, sheet="S", file="f.xlsx", member=None):
    out = []
    for r, c, v in rows:
        if isinstance(v, bool):
            out.append((file, member, sheet, 1, r, c, "bool", None, str(v).upper()))
        elif isinstance(v, int):
            out.append((file, member, sheet, 1, r, c, "int", float(v), str(v)))
        elif isinstance(v, float):
            out.append((file, member, sheet, 1, r, c, "float", v, str(v)))
        else:
            out.append((file, member, sheet, 1, r, c, "string", None, v))
    return spark.createDataFrame(out, SCHEMA)


def test_product_flow_rows(spark):
    c = cells(spark, [(6, 1, "Libros"), (13, 2, "2022"), (13, 3, "2023p"), (13, 4, "2024pr"), (13, 5, "1999"),
                      (15, 1, "Importaciones totales"), (15, 2, 10.0), (15, 4, 3.5),
                      (16, 1, "  EXPORTACIONES (FOB)"), (16, 3, 7.0), (17, 1, "Otros"), (17, 2, 1.0)],
              sheet="Cuadro 1")
    rows = {(r["flow"], r["year"]): r for r in unpivot_flow_rows(
        c, 13, {"importaciones": "imports", "exportaciones": "exports"}, (6, 1)).collect()}
    assert len(rows) == 6
    assert rows[("imports", 2022)]["value"] == 10.0 and rows[("imports", 2023)]["value"] is None
    assert rows[("imports", 2024)]["status"] == "preliminary" and rows[("exports", 2023)]["status"] == "provisional"
    assert rows[("exports", 2023)]["label"] == "  EXPORTACIONES (FOB)" and rows[("exports", 2023)]["product"] == "Libros"


def test_section_fill(spark):
    labels = spark.createDataFrame(
        [("s", 11, "Exportaciones"), ("s", 12, "Música"), ("s", 13, "Otro"), ("s", 14, "Importaciones"),
         ("s", 15, "Música"), ("s", 10, "Antes")], "sheet string, row_index int, label string")
    got = {(r["row_index"]): (r["flow"], r["sector"]) for r in
           section_fill(labels, ["sheet"], "row_index", "label", {"Exportaciones": "exports",
                                                                   "Importaciones": "imports"}, ["Música"]).collect()}
    assert got == {11: ("exports", "Total"), 12: ("exports", "Música"), 14: ("imports", "Total"),
                   15: ("imports", "Música")}


def test_block_cutoff_without_stop_keeps_all(spark):
    df = spark.createDataFrame([("s", 1, "a"), ("s", 2, "Fuente: x"), ("s", 3, "b"), ("t", 1, "c")],
                               "sheet string, row_index int, label string")
    kept = block_cutoff(df, ["sheet"], "row_index", F.col("label").startswith("Fuente"))
    assert sorted((r[0], r[1]) for r in kept.select("sheet", "row_index").collect()) == [("s", 1), ("t", 1)]


def test_fixed_range_and_record(spark):
    c = cells(spark, [(6, 1, "Total"), (6, 3, 100.0), (8, 1, 11), (8, 3, 60.0), (8, 4, 1.5),
                      (9, 1, "abc"), (9, 3, 5.0), (10, 3, 7.0), (12, 1, 12), (12, 3, 40.0),
                      (3, 2, "Brasil"), (4, 2, 2023)])
    rows = {r["key"]: r for r in extract_range(c, 8, 25, 1, {"c": 3, "d": 4}, 6).collect()}
    assert set(rows) == {11, 12, None}
    assert rows[None]["c"] == 100.0 and rows[None]["is_total"] and rows[11]["d"] == 1.5
    rec = extract_record(c, {"country": (3, 2), "year": (4, 2), "blank": (5, 2)}).first()
    assert (rec["country"], rec["year"], rec["blank"]) == ("Brasil", "2023", None)


def test_section_headers_match_by_prefix_in_any_case(spark):
    c = cells(spark, [(4, 2, 2021), (4, 3, 2022), (4, 4, 2023), (11, 1, "EXPORTACIONES culturales"), (11, 2, 9.0),
                      (12, 1, "Libros"), (12, 3, 4.0)], sheet="Cuadro 1")
    got = {(r["sector"], r["year"]): (r["flow"], r["value"]) for r in sheets.section_flow_fill(c).collect()}
    assert len(got) == 6 and got[("Total", 2021)] == ("exports", 9.0) and got[("Libros", 2022)] == ("exports", 4.0)


def test_extracts_read_only_their_own_sheets(spark):
    rows = [(8, 1, 11), (8, 3, 60.0), (3, 2, "Brasil")]
    c = cells(spark, rows, sheet="Tabela 10.1").union(cells(spark, rows, sheet="Tabela 10.4")).union(cells(spark, rows))
    assert [(r["sheet"], r["key"], r["c"]) for r in sheets.fixed_range_extract(c).collect()] == [("Tabela 10.1", 11, 60.0)]
    assert [(r["sheet"], r["b3"]) for r in sheets.form_record_extract(c).collect()] == [("Tabela 10.4", "Brasil")]


def test_graded_values_in_any_column(spark):
    c = cells(spark, [(5, 1, "Norte"), (5, 80, 10.5), (5, 81, "E")])
    assert [(r["col_index"], r["grade"]) for r in value_grade_pairs(c, 5).where("grade = 'E'").collect()] == [(80, "E")]
