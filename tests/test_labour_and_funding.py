"""Pay, concentration, sponsors and funding on small tables made up for the tests."""

import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessella.operators.quality import CheckFailed
from tessella.plans import labour, pay_premium, reconciliation

SQL_CHECKED = [(labour, "municipality_specialisation"), (labour, "cultural_pay_gaps"), (reconciliation, "panel_reconciliation"),
               ]


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_specialisation(spark):
    jobs = [(2020, "SP", "1", "0100000"), (2020, "SP", "1", "100000"), (2020, "SP", "1", "9999999"), (2020, "SP", "2", None), (2020, "SP", "2", "0100000"),
            (2020, "IGNORADO", "1", "0100000"), (2020, "RJ", None, "0100000"), (2020, "SP", "2", "0200000")]
    industries = spark.createDataFrame([("01000", "direct", "Books"), ("02000", "direct", None)], "cnae_2_subclasse string, relacao_cultura string, siic_dominio string")
    counts = labour.job_counts(spark.createDataFrame(jobs, "ano int, sigla_uf string, id_municipio string, cnae_2_subclasse string"), industries)
    assert counts.where("not placed").agg(F.sum("n_jobs")).first()[0] == 2
    assert set(rows(labour.specialisation(counts).withColumn("quotient", F.round("quotient", 6)).withColumn("pct_of_domain", F.round("pct_of_domain", 3)))) == {
        (2020, "1", "Books", 2, 3, 66.667, 1.333333), (2020, "2", "Books", 1, 3, 33.333, 0.666667), (2020, "2", None, 1, 3, 100.0, 2.0)}


def test_pay_gaps(spark):
    jobs = [(2020, True, True, 100.0, "F", "2"), (2020, True, True, 200.0, "M", None), (2020, True, True, None, None, None), (2020, False, False, 5.0, "F", "8"),
            (2021, False, True, 0.0, "M", "8"), (2021, False, True, 7.0, "F", "4")]
    got = labour.pay_gaps(spark.createDataFrame(jobs, "year int, is_cut_a boolean, is_cut_b boolean, pay double, sexo string, raca_cor string"),
                          spark.createDataFrame([(2020, 2.0)], "year int, factor double"))
    assert rows(got, "year", "work_group") == [(2020, "both", 3, 75.0, 300.0, 0.5, None), (2020, "neither", 1, 25.0, 10.0, None, None),
                                               (2021, "occupation", 2, 100.0, None, None, None)]


def test_release_stops_when_jobs_are_missing(spark):
    report = lambda *data: spark.createDataFrame(data, "year int, state string, measure string, residual long, passed boolean")
    reconciliation.require_jobs_add_up(report((2020, "SP", "establishments", 3, False), (2020, "SP", "jobs", 0, True)))
    with pytest.raises(CheckFailed, match="2021.*RJ"):
        reconciliation.require_jobs_add_up(report((2021, "RJ", "jobs", 1, False)))


def _fit_with_worker_effects(data):
    """Least squares with a column for every worker, year and domain."""
    names = sorted({("w", w) for w, *_ in data} | {("y", y) for _, y, *_ in data} | {("d", d) for _, _, c, d, _ in data if c}, key=repr)
    x = np.array([[float(n in (("w", w), ("y", y), ("d", d) if c else None)) for n in names] for w, y, c, d, _ in data])
    solution = np.linalg.pinv(x) @ np.array([p for *_, p in data])
    known = np.abs(np.eye(len(names)) - np.linalg.pinv(x) @ x).max(axis=1) < 1e-8
    return {n[1]: 100 * np.expm1(s) if k else None for n, s, k in zip(names, solution, known) if n[0] == "d"}


def test_pay_premium_equals_a_fit_with_worker_effects(spark):
    rng = np.random.default_rng(8)
    data = []
    for worker in range(60):
        for year in rng.choice(range(2015, 2021), rng.integers(1, 6)):
            domain = [None, "Books", "Music", "other"][rng.integers(4)]
            data.append((f"w{worker}", int(year), domain != "other", domain if domain != "other" else None, float(worker / 9 + rng.normal())))
    # Circus is only ever the one job of a worker, and Radio the only industry of another: nothing tells their pay apart from the workers'.
    data += [("x", 2016, True, "Circus", 3.0), ("y", 2016, True, "Radio", 2.0), ("y", 2017, True, "Radio", 2.5)]
    fit = lambda d: {r["domain"]: r for r in pay_premium.domain_premiums(spark.createDataFrame(
        d, "worker string, year int, cultural boolean, domain string, log_pay double")).collect()}
    got, expected = fit(data), _fit_with_worker_effects(data)
    assert {d: r["premium_pct"] for d, r in got.items()} == pytest.approx(expected) and expected["Circus"] is None is expected["Radio"]
    assert got["Books"]["n_jobs"] == sum(d[3] == "Books" for d in data) and got["Books"]["n_workers"] == len({d[0] for d in data if d[3] == "Books"})
    moved = [(w, y, c, d, p + 5 * (w == "w3") - 2 * (y == 2018)) for w, y, c, d, p in data]
    assert {d: r["premium_pct"] for d, r in fit(moved).items()} == pytest.approx({d: r["premium_pct"] for d, r in got.items()})
    assert fit([d for d in data if not d[2]]) == {}
