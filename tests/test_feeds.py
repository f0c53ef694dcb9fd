"""File readers: tagged CSV folders, JSON-lines positions, saved series arrays.

Every file below is made up for the test and written to a fresh folder.
"""

import json
import os
import tempfile

from tessella.plans.records import quarantine, records_table
from tessella.sources.feeds import read_jsonl_lines, read_saved_series, read_tagged_csv, unpivot_measures


def test_tagged_csv_with_bom_blank_and_absent_column(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/musica__corrientes")
    os.makedirs(f"{root}/libros__constantes")
    with open(f"{root}/musica__corrientes/a.csv", "w", encoding="utf-8-sig") as fh:
        fh.write("indice_tiempo,expo_musica,impo_musica,saldo_comercial_musica\n2019-01-01,10,4,6\n2020-01-01,,5,\n")
    with open(f"{root}/libros__constantes/b.csv", "w", encoding="utf-8") as fh:
        fh.write("indice_tiempo,expo_libros,impo_libros\n2021-01-01,3.5,1\n")
    frames = read_tagged_csv(spark, root, r"^(.+)__(.+)$", ["segment", "price_basis"])
    assert sorted(frames) == ["libros__constantes", "musica__corrientes"]
    assert frames["musica__corrientes"].columns[0] == "indice_tiempo"
    m = {"expo_": "exports", "impo_": "imports", "saldo_comercial_": "balance"}
    rows = {(r["indice_tiempo"], r["flow"]): r["value"] for f in frames.values()
            for r in unpivot_measures(f, ["indice_tiempo", "segment"], m).collect()}
    assert rows[("2019-01-01", "balance")] == 6.0 and rows[("2020-01-01", "exports")] is None
    assert rows[("2021-01-01", "balance")] is None and rows[("2021-01-01", "exports")] == 3.5


def test_jsonl_positions_and_records(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ['{"PRONAC": "1", "nome": "Proj\\u00e9to"}', "", "  ", "{broken", '{"PRONAC": "1", "nome": "Projéto"}']
    with open(f"{root}/p1.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_jsonl_lines(spark, root)
    got = sorted((r["line_no"], r["line"]) for r in df.collect())
    assert [n for n, _ in got] == [1, 2, 3, 4, 5]
    recs = records_table(df).collect()
    assert [r["nome"] for r in recs] == ["Projéto", "Projéto"]
    assert [r["line_no"] for r in quarantine(df).collect()] == [4]


def test_saved_series(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{root}/series_433.json", "w") as fh:
        json.dump([{"data": "01/01/2024", "valor": "0,42"}, {"data": "01/02/2024", "valor": "-"}], fh)
    names = spark.createDataFrame([(433, "Consumer prices - monthly change (%)")], "series_code long, series_name string")
    pts = read_saved_series(spark, root, names).collect()
    assert sorted((p["series_code"], p["data"], p["valor"]) for p in pts) == [
        (433, "01/01/2024", "0,42"), (433, "01/02/2024", "-")]
    assert all(p["series_name"].startswith("Consumer") and p["captured_on"] is not None for p in pts)


def test_line_numbers_exact_across_file_splits(spark):
    # Made-up lines for the test: long enough that each file spans many small splits.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = {}
    for name, ending, n in [("a.jsonl", "\n", 400), ("b.jsonl", "\r\n", 250), ("c.jsonl", "\r", 30)]:
        lines = [f'{{"PRONAC": "{name}-{i}", "pad": "{"x" * (i % 37)}"}}' if i % 11 else "" for i in range(n)]
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(ending.join(lines) + ending)
        expected.update({(name, i + 1): line for i, line in enumerate(lines)})
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2k")
    try:
        df = read_jsonl_lines(spark, root)
        assert df.rdd.getNumPartitions() > 3
        got = {(r["source_file"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set(key, before)
    assert got == expected


def test_lines_survive_other_splits_on_reading(spark, tmp_path):
    from tessella.sources.feeds import read_jsonl_lines
    (tmp_path / "a.jsonl").write_text("".join(f'{{"n": {i}}}\n' for i in range(20_000)))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes")}
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        lines = read_jsonl_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {i + 1: f'{{"n": {i}}}' for i in range(20_000)}
