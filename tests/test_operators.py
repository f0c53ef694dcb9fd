"""Generic operators with hand-written expectations."""

import pytest
from pyspark.sql import functions as F


def test_code_padding(spark):
    from tessella.functions.codes import code_prefix, pad_code
    df = spark.createDataFrame([("312401",), ("12345678",), (None,)], "c string")
    got = [tuple(r) for r in df.select(pad_code("c", 7).alias("p")).select(
        "p", code_prefix("p", 5), code_prefix("p", 2)).collect()]
    assert got == [("0312401", "03124", "03"), ("12345678", "12345", "12"), (None, None, None)]


def test_admission_months(spark):
    from tessella.functions.numbers import truncated_int
    df = spark.createDataFrame([("0",), ("7",), ("13",), ("x",), (" 07 ",), ("3.9",), (None,), ("",)], "m string")
    assert [r[0] for r in df.select(truncated_int("m", -1)).collect()] == [0, 7, 13, -1, 7, 3, -1, -1]


def test_period_labels(spark):
    from tessella.functions.periods import period_label
    df = spark.createDataFrame([("2014",), ("2023p",), ("2024pr",), ("1999",), ("2023P",)], "t string")
    got = [(r[0]["year"], r[0]["status"]) for r in df.select(period_label("t")).collect()]
    assert got == [(2014, "final"), (2023, "provisional"), (2024, "preliminary"), (None, None), (None, None)]


def test_shares_and_medians(spark):
    from tessella.operators.aggregates import group_shares
    df = spark.createDataFrame([("a", "F", 1.0), ("a", "M", 2.0), ("a", None, None), ("a", "2", 10.0),
                                ("a", None, 20.0), ("b", None, None)], "k string, sexo string, v double")
    got = {r["k"]: r["s"] for r in group_shares(df, ["k"], {"s": ("sexo", ["F", "2"])}).collect()}
    assert got["a"] == pytest.approx(2 / 3) and got["b"] is None
    med = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert med["a"] == 6.0


def test_rebase_and_deflate(spark):
    from tessella.operators.joins import deflate_columns, rebase_factors
    annual = spark.createDataFrame([(2020, 100.0), (2024, 125.0)], "year int, idx double")
    f = rebase_factors(annual, "year", "idx", 2024)
    assert {r["year"]: r["factor"] for r in f.collect()} == {2020: 1.25, 2024: 1.0}
    pay = spark.createDataFrame([(2020, 80.0), (2021, 50.0)], "year int, pay double")
    out = deflate_columns(pay, f, "year", ["pay", "absent"])
    again = deflate_columns(out, f, "year", ["pay"])
    assert again.columns == ["year", "pay", "pay_ipca"]
    assert {r["year"]: r["pay_ipca"] for r in again.collect()} == {2020: 100.0, 2021: None}


def test_fx_convert_and_balance(spark):
    from tessella.operators.aggregates import pivot_balance
    from tessella.operators.joins import fx_convert
    vals = spark.createDataFrame([(2020, "02", 1079802.0), (2020, "01", 2327848.0)], "year int, flow string, v double")
    bal = pivot_balance(vals, ["year"], "flow", "v", "02", "01").first()
    assert bal["balance"] == -1248046.0
    rates = spark.createDataFrame([(2020, 4071.51), (2021, 0.0)], "year int, rate double")
    conv = fx_convert(spark.createDataFrame([(2020, -1248046.0), (2021, 5.0), (2022, 1.0)], "year int, v double"),
                      rates, ["year"], "v", "usd")
    got = {r["year"]: r["usd"] for r in conv.collect()}
    assert round(got[2020]) == -307 and got[2021] is None and got[2022] is None


def test_growth_and_totals(spark):
    from tessella.operators.quality import check_totals
    from tessella.operators.windows import yoy_growth
    s = spark.createDataFrame([(2019, 1121.0), (2020, 905.8), (2021, 1086.0), (2022, 1394.0), (2023, 1631.0)],
                              "year int, v double")
    g = {r["year"]: r["growth_pct"] for r in yoy_growth(s.withColumn("k", F.lit(1)), ["k"], "year", "v").collect()}
    assert g[2019] is None and abs(g[2020] + 19.2) <= 0.6 and abs(g[2022] - 28.3) <= 0.6 and abs(g[2023] - 17.0) <= 0.6
    parts = spark.createDataFrame([("w", 5140.0), ("w", 3600.0), ("w", 3940.0)], "g string, v double")
    t = check_totals(parts, ["g"], "v", 13970.0, 1800.0).first()
    assert t["residual"] == 1290.0 and round(t["residual_pct"], 1) == 9.2 and t["passed"]


def test_scan_partitioned_prunes(spark):
    import tempfile
    from tessella.sinks.parquet import write_partitioned
    from tessella.sources.tables import scan_partitioned
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    write_partitioned(spark.createDataFrame([(2019, 1), (2020, 2), (2021, 3)], "year int, v int"), root, ["year"])
    df = scan_partitioned(spark, root, "year", [2020, 2021])
    assert sorted(r["v"] for r in df.collect()) == [2, 3]
    assert "PartitionFilters: [year#" in df._jdf.queryExecution().executedPlan().toString()


def test_ratios(spark):
    from tessella.functions.numbers import complement_share, ratio
    df = spark.createDataFrame([(13.43, 24.13), (1.0, 0.0), (None, 2.0)], "a double, b double")
    got = [tuple(r) for r in df.select(ratio("a", "b", 100.0), complement_share("a")).collect()]
    assert got[0] == (55.657, pytest.approx(86.57)) and got[1][0] is None and got[2] == (None, None)


def test_broadcast_bound_counts_rows_and_bytes(spark):
    from tessella.operators.joins import bounded_broadcast, fits_broadcast
    small = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    wide = spark.createDataFrame([("k", "x" * 5000)], "k string, note string")
    assert fits_broadcast(small)
    assert fits_broadcast(spark.range(0))
    assert not fits_broadcast(spark.range(11), max_rows=10)
    assert not fits_broadcast(wide, max_bytes=1000)
    facts = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    joined = facts.join(bounded_broadcast(wide, max_bytes=1000), "k", "left")
    assert joined.count() == 3


def test_lookup_enrich_never_multiplies_rows(spark):
    from tessella.operators.joins import lookup_enrich
    facts = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    dim = spark.createDataFrame([("a", "z"), ("a", "y"), ("c", "x")], "k string, label string")
    got = sorted(tuple(r) for r in lookup_enrich(facts, dim, "k", ["label"],
                                                 fallback={"label": F.lit("?")}).select("v", "label").collect())
    assert got == [(1, "y"), (2, "y"), (3, "?"), (4, "?")]


def test_reading_a_table_changes_no_setting(spark, sf0001):
    from tessella.session import read_table
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    read_table(spark, sf0001, "jobs_raw")
    assert spark.conf.get(key, None) == before


def test_concentration_sums_each_member_first(spark):
    from tessella.operators.aggregates import concentration_index
    df = spark.createDataFrame([("e", "p1", 3.0), ("e", "p1", 1.0), ("e", "p2", 4.0),
                                ("z", "p1", 2.0), ("z", "p2", -2.0)], "g string, m string, v double")
    got = {r["g"]: (r["n_partners"], r["total"], r["hhi"]) for r in concentration_index(df, ["g"], "v", "m").collect()}
    assert got["e"] == (2, 8.0, 0.5)
    assert got["z"] == (2, 0.0, None)


def test_derived_component_from_published_totals(spark):
    from tessella.operators.joins import derive_component
    df = spark.createDataFrame([("2020", "total", 685133.0), ("2020", "services", 417851.0),
                                ("2021", "total", 10.0), ("2022", "services", 1.0)], "year string, item string, v double")
    got = {r["year"]: (r["item"], r["v"], r["is_derived"]) for r in
           derive_component(df, ["year"], "item", "total", "services", "goods", "v").collect()}
    assert got == {"2020": ("goods", 267282.0, True), "2021": ("goods", None, True), "2022": ("goods", None, True)}


def test_parts_against_published_total_and_largest_share(spark):
    from tessella.operators.quality import check_totals
    from tessella.operators.windows import share_of_total
    parts = spark.createDataFrame([("g", "a", 12590.0), ("g", "b", 727.0), ("g", "c", 219.0), ("g", "d", 208.0),
                                   ("g", "e", 231.0)], "g string, part string, v double")
    t = check_totals(parts, ["g"], "v", 13970.0, 10.0).first()
    assert (t["parts_sum"], t["residual"], t["passed"]) == (13975.0, -5.0, True)
    top = share_of_total(parts, ["g"], "v").orderBy(F.col("share_pct").desc()).first()
    assert (top["part"], round(top["share_pct"], 1)) == ("a", 90.1)
