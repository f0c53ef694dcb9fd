"""Exact medians: the distributed selection path against the in-memory aggregate."""

import math

from pyspark.sql import functions as F

from tessella.operators import aggregates
from tessella.operators.aggregates import group_medians, ranked_medians
from tessella.session import materialize


def test_ranked_equals_in_memory(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", None), ("a", 10.0), ("a", 20.0),   # even count of values
            ("b", 5.0), ("b", 5.0), ("b", 7.0),                               # repeats
            (None, 3.0), (None, 4.0),                                          # NULL key forms a group
            ("c", None)]                                                      # only NULL values
    big = [("hot", float(i % 97)) for i in range(5000)]
    df = spark.createDataFrame(rows + big, "k string, v double").repartition(7)
    exact = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    ranked = {r["k"]: r["m"] for r in ranked_medians(df, ["k"], "v", "m").collect()}
    assert ranked["a"] == 6.0
    for k, v in exact.items():
        if v is not None:
            assert ranked[k] == v, k
    assert "c" not in ranked
    split = {r["k"]: r["m"] for r in group_medians(df, ["k"], {"m": "v"}).collect()}
    assert split == exact


def _brute_medians(rows):
    import statistics
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    out = {}
    for k, vs in groups.items():
        vals = [v for v in vs if v is not None]
        out[k] = statistics.median(vals) if vals else None
    return out


def test_split_medians_match_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    keys = st.sampled_from(["a", "b", "c", None])
    values = st.one_of(st.none(), st.integers(-50, 50).map(float))

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(keys, values, values), min_size=1, max_size=60))
    def check(rows):
        df = spark.createDataFrame(rows, "k string, v double, w double").repartition(3)
        want_v = _brute_medians([(k, v) for k, v, _ in rows])
        want_w = _brute_medians([(k, w) for k, _, w in rows])
        got = {r["k"]: (r["mv"], r["mw"]) for r in
               group_medians(df, ["k"], {"mv": "v", "mw": "w"}).collect()}
        assert got == {k: (want_v[k], want_w[k]) for k in want_v}

    check()


def test_groups_without_exchange_reuse(spark):
    rows = [("a", float(i)) for i in range(9)] + [("b", 1.0), ("b", None), ("b", 4.0)] + [(None, 2.0)] * 4
    df = spark.createDataFrame(rows, "k string, v double")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["k"]: r["m"] for r in group_medians(df, ["k"], {"m": "v"}).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {"a": 4.0, "b": 2.5, None: 2.0}


def test_values_far_from_the_middle_are_left_out_early(spark, monkeypatch):
    """The stored tables hold a small part of the 20,000 different values, and both middle ones."""
    stored = []
    monkeypatch.setattr(aggregates, "materialize", lambda df, name: stored.append(materialize(df, name)) or stored[-1])
    df = spark.range(20_000).select((F.col("id") % 2).alias("k"), F.exp(F.col("id") / 2_000).alias("v"), (-F.col("id")).alias("w"))
    got = {r["k"]: (r["v"], r["w"]) for r in ranked_medians(df, ["k"], {"v": "v", "w": "w"}).collect()}
    exact = df.groupBy("k").agg(F.median("v"), F.median("w")).collect()
    assert got == {k: (v, w) for k, v, w in exact}
    assert sum(table.count() for table in stored) < 5_000


def test_odd_values_keep_their_order(spark):
    """Infinite, undefined, tiny, repeated and crowded values; a middle pair far apart; groups and columns without values."""
    inf, nan = float("inf"), float("nan")
    groups = {"ends": [-inf, -1e300, -5.0, 1e-300, 7.0], "apart": [-1e9, -3.0, 1e6, inf], "nan": [1.0, nan, nan], "half": [1.0, 2.0, nan, nan],
              "zeros": [-0.0, 0.0, 0.0, 3.0], "crowded": [1e6 + i / 64 for i in range(501)], None: [4.0, None, 6.0], "none": [None]}
    df = spark.createDataFrame([(k, v, None) for k, vs in groups.items() for v in vs], "k string, v double, w double").repartition(5)
    got = {r["k"]: (r["mv"], r["mw"]) for r in ranked_medians(df, ["k"], {"mv": "v", "mw": "w"}).collect()}
    assert {k for k, (v, _) in got.items() if math.isnan(v)} == {"nan", "half"} and {w for _, w in got.values()} == {None}
    assert {k: v for k, (v, _) in got.items() if not math.isnan(v)} == {
        "ends": -5.0, "apart": (1e6 - 3) / 2, "zeros": 0.0, "crowded": 1e6 + 250 / 64, None: 5.0}
    assert ranked_medians(df.limit(0), ["k"], "v", "m").collect() == []


def test_groups_that_span_many_slices(spark):
    """Medians in any slice, with repeated rows, a NULL key and a column without values in one group; the values are joined with nothing at the end."""
    df = spark.range(6_000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k"), (1e6 + F.col("id") / 64).alias("v"),
                                   F.when(F.col("id") % 3 != 1, F.floor(F.col("id") / 50).cast("double")).alias("w"))
    df = df.union(df.where("v < 1000040"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        medians = ranked_medians(df, ["k"], {"mv": "v", "mw": "w"})
        got = {r["k"]: (r["mv"], r["mw"]) for r in medians.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {k: (v, w) for k, v, w in df.groupBy("k").agg(F.median("v"), F.median("w")).collect()}
    assert "Join" not in medians._jdf.queryExecution().optimizedPlan().toString()


def test_only_values_close_to_the_middle_are_stored(spark, monkeypatch):
    """Of 20,000 different values in a group, the histogram takes those within a few hundredths of the median."""
    stored = {}
    monkeypatch.setattr(aggregates, "materialize", lambda df, name: stored.setdefault(name, materialize(df, name)))
    df = spark.range(20_000).select(F.lit("a").alias("k"), (1_000.5 + F.col("id")).alias("v"), F.lit(None).cast("double").alias("w"))
    assert [tuple(r) for r in ranked_medians(df, ["k"], {"v": "v", "w": "w"}).collect()] == [("a", 11_000.0, None)]
    assert stored["median_histogram"].count() < 500
