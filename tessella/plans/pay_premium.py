"""What cultural domains pay once it is taken into account who works there.

Log pay is modelled as one effect per worker, one per year and one per domain, fitted
by least squares. Subtracting each worker's own means removes the worker effects
exactly; what is left are sums over workers, one small matrix whatever the number of jobs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators.joins import bounded_broadcast
from tessella.plans.microdata import direct_classes, with_codes
from tessella.plans.workers import one_time_salt, worker_rows
from tessella.session import intermediates, materialize, read_table

_NO_WEIGHT = 1e-9      # share of its own variation below which a direction counts as undetermined
_RESULT = "domain string, n_jobs long, n_workers long, premium_pct double"


def _determined_effects(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``matrix @ effects = right``; effects that the equations leave open are NaN."""
    effects = np.full(len(right), np.nan)
    used = np.flatnonzero(np.diag(matrix) > 0)
    if not len(used):
        return effects
    scale = 1 / np.sqrt(np.diag(matrix)[used])
    values, vectors = np.linalg.eigh(matrix[np.ix_(used, used)] * np.outer(scale, scale))
    firm = values > _NO_WEIGHT
    solved = scale * (vectors[:, firm] @ ((vectors[:, firm].T @ (right[used] * scale)) / values[firm]))
    is_open = (vectors[:, ~firm] ** 2).sum(axis=1) > _NO_WEIGHT
    effects[used] = np.where(is_open, np.nan, solved)
    return effects


def domain_premiums(rows: DataFrame) -> DataFrame:
    """``domain, n_jobs, n_workers, premium_pct`` for every cultural domain in ``rows``.

    ``rows`` has one row per job: ``worker, year, cultural, domain, log_pay``, and is read
    twice, so it should be stored. Jobs that aren't ``cultural`` are the base. A premium
    is NULL where no worker's moves tell it apart from other effects.
    """
    cells = {(r["year"], r["cultural"], r["domain"]): r["n"] for r in rows.groupBy("year", "cultural", "domain").agg(F.count("*").alias("n")).collect()}
    years = sorted({y for y, _, _ in cells})
    domains = sorted({d for _, cultural, d in cells if cultural}, key=lambda d: (d is None, d))
    if not domains:
        return rows.sparkSession.range(0).selectExpr(*(f"cast(null as {t}) {n}" for n, t in (c.split() for c in _RESULT.split(", "))))
    features = [F.col("year") == y for y in years] + [F.col("cultural") & F.col("domain").eqNullSafe(F.lit(d)) for d in domains]
    k, first = len(features), len(years)
    workers = rows.groupBy("worker").agg(
        F.count("*").alias("n"), F.avg("log_pay").alias("mean"), *(F.count_if(f).alias(f"c{i}") for i, f in enumerate(features)),
        *(F.coalesce(F.sum(F.when(f, F.col("log_pay"))), F.lit(0.0)).alias(f"s{i}") for i, f in enumerate(features)))
    c = [F.col(f"c{i}") for i in range(k)]
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    sums = workers.agg(
        F.array(*(F.sum((c[i] if i == j else F.lit(0)) - c[i] * c[j] / F.col("n")) for i, j in upper)).alias("products"),
        F.array(*(F.sum(F.col(f"s{i}") - c[i] * F.col("mean")) for i in range(k))).alias("right"),
        F.array(*(F.sum(c[i]) for i in range(first, k))).alias("n_jobs"), F.array(*(F.count_if(c[i] > 0) for i in range(first, k))).alias("n_workers")).first()
    matrix = np.zeros((k, k))
    for (i, j), value in zip(upper, sums["products"]):
        both = cells.get((years[i], True, domains[j - first]), 0) if i < first <= j else 0
        matrix[i, j] = matrix[j, i] = value + both
    effects = _determined_effects(matrix, np.array(sums["right"]))[first:]
    premiums = [None if np.isnan(e) else float(100 * np.expm1(e)) for e in effects]
    return rows.sparkSession.createDataFrame(list(zip(domains, sums["n_jobs"], sums["n_workers"], premiums)), _RESULT)


def cultural_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less each cultural domain pays the same workers than other industries do."""
    classes = bounded_broadcast(direct_classes(read_table(spark, data_dir, "industry_codes")))
    jobs = read_table(spark, data_dir, "worker_jobs").where("valor_remuneracao_media > 0").select(
        "worker_number", "ano", "cnae_2_subclasse", "valor_remuneracao_media")
    with intermediates(spark):
        rows = with_codes(worker_rows(jobs, one_time_salt(spark)), occupation=None).join(classes, "class_code", "left").select(
            "worker", F.col("ano").cast("int").alias("year"), F.coalesce("is_cut_a", F.lit(False)).alias("cultural"), "domain",
            F.log("valor_remuneracao_media").alias("log_pay"))
        return domain_premiums(materialize(rows, "worker_pay"))
