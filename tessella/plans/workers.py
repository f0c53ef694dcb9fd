"""Workers followed through a register: how many jobs they hold, and how they move between industries.

Register numbers identify people. They are replaced by salted pseudonyms in the
same step that reads them, and every question here only needs to know which rows
belong together, so each run draws its own salt and forgets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.operators.aggregates import ranked_medians
from tessella.operators.joins import bounded_broadcast
from tessella.plans.microdata import direct_classes, with_codes
from tessella.plans.publishing import pseudonymise
from tessella.session import intermediates, materialize, read_table, scratch_location


def one_time_salt(spark: SparkSession) -> DataFrame:
    """A table with one random ``salt``, drawn on an executor, so that it stands in no plan, setting or log.

    Open it inside :func:`tessella.session.intermediates`, which removes it at the end.
    """
    return materialize(spark.range(1).select(F.concat(F.uuid(), F.uuid()).alias("salt")), "salt")


def worker_rows(jobs: DataFrame, salts: DataFrame) -> DataFrame:
    """Rows of known workers with their pseudonym ``worker`` in place of the number."""
    return pseudonymise(jobs.where("worker_number is not null"), "worker_number", salts, out="worker").drop("worker_number")


def jobs_per_worker(rows: DataFrame) -> DataFrame:
    """Per year and number of jobs held: workers, their share, and the share of those with at least as many.

    ``rows`` has one row per job: ``year`` and ``worker``. Windows run over the few different numbers only.
    """
    held = rows.groupBy("year", "worker").agg(F.count("*").alias("jobs_held"))
    counts = held.groupBy("year", "jobs_held").agg(F.count("*").alias("n_workers"))
    year = Window.partitionBy("year")
    share = lambda n: F.lit(100.0) * n / F.sum("n_workers").over(year)
    from_top = year.orderBy(F.desc("jobs_held")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("year", "jobs_held", "n_workers", share(F.col("n_workers")).alias("pct_workers"),
                         share(F.sum("n_workers").over(from_top)).alias("pct_at_least"))


def multiple_jobs_per_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many workers hold one, two or more jobs in a year."""
    target = scratch_location(spark, "jobs_per_worker")
    with intermediates(spark):
        rows = worker_rows(read_table(spark, data_dir, "worker_jobs").select("ano", "worker_number"), one_time_salt(spark))
        jobs_per_worker(rows.select(F.col("ano").cast("int").alias("year"), "worker")).write.parquet(target)
    return spark.read.parquet(target)


def yearly_moves(rows: DataFrame) -> DataFrame:
    """Each worker's status in a year and in the next: ``year``, ``origin``, ``destination``, ``pay_change_pct``.

    ``rows`` has one row per job: ``year``, ``worker``, ``cultural``, ``pay``. A worker is
    ``cultural`` with at least one such job, ``other`` with none, ``absent`` without any
    job. Only pairs of years that both occur in ``rows`` count.
    """
    years = sorted(r[0] for r in rows.select("year").distinct().collect())
    # Dealt by worker at once: the sums and the look at neighbouring years then need no further shuffle.
    yearly = rows.repartition("worker").groupBy("worker", "year").agg(
        F.when(F.bool_or("cultural"), F.lit("cultural")).otherwise("other").alias("status"), F.sum("pay").alias("pay"))
    order = Window.partitionBy("worker").orderBy("year")
    stayed = F.lead("year").over(order) == F.col("year") + 1
    came_back = F.coalesce(F.lag("year").over(order) != F.col("year") - 1, F.lit(True))
    later = F.lead("pay").over(order)
    near = yearly.select(
        "year", "status", F.when(stayed, F.lead("status").over(order)).otherwise("absent").alias("next"),
        F.when(stayed & (F.col("pay") > 0) & (later > 0), F.lit(100.0) * (later / F.col("pay") - 1)).alias("change"),
        came_back.alias("entered"))
    onward = F.when(F.col("year").isin([y for y in years if y + 1 in years]), F.struct(
        "year", F.col("status").alias("origin"), F.col("next").alias("destination"), F.col("change").alias("pay_change_pct")))
    entry = F.when(F.col("entered") & F.col("year").isin([y for y in years if y - 1 in years]), F.struct(
        (F.col("year") - 1).alias("year"), F.lit("absent").alias("origin"), F.col("status").alias("destination"),
        F.lit(None).cast("double").alias("pay_change_pct")))
    return near.select(F.inline(F.array_compact(F.array(onward, entry))))


def move_summary(moves: DataFrame) -> DataFrame:
    """Workers, their share of the origin, and the exact median pay change, per year, origin and destination."""
    keys = ["year", "origin", "destination"]
    counts = moves.groupBy(*keys).agg(F.count("*").alias("n_workers"))
    of_origin = F.lit(100.0) * F.col("n_workers") / F.sum("n_workers").over(Window.partitionBy("year", "origin"))
    medians = ranked_medians(moves, keys, "pay_change_pct", "median_pay_change_pct")
    return counts.withColumn("pct_of_origin", of_origin).join(medians, keys, "left").select(
        *keys, "n_workers", "pct_of_origin", "median_pay_change_pct")


def worker_industry_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who stays in cultural industries from one year to the next, who enters or leaves, and how their pay changes."""
    target = scratch_location(spark, "worker_moves")
    classes = bounded_broadcast(direct_classes(read_table(spark, data_dir, "industry_codes")).select("class_code", "is_cut_a"))
    jobs = read_table(spark, data_dir, "worker_jobs").select("worker_number", "ano", "cnae_2_subclasse", "valor_remuneracao_media")
    with intermediates(spark):
        rows = with_codes(worker_rows(jobs, one_time_salt(spark)), occupation=None).join(classes, "class_code", "left").select(
            F.col("ano").cast("int").alias("year"), "worker", F.coalesce("is_cut_a", F.lit(False)).alias("cultural"),
            F.col("valor_remuneracao_media").alias("pay"))
        moves = materialize(yearly_moves(rows), "yearly_moves")
        move_summary(moves).write.parquet(target)
    return spark.read.parquet(target)
