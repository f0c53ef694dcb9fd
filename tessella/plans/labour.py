"""Where cultural jobs concentrate, and what they pay compared with all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.operators.aggregates import ranked_medians
from tessella.operators.joins import bounded_broadcast
from tessella.plans.microdata import (BLACK_OR_MIXED_CODES, UNKNOWN_STATE, WOMEN_CODES, direct_classes, flag_cuts, read_microdata,
                                      with_codes)
from tessella.plans.series import cpi_deflators
from tessella.session import materialize, read_table, scratch_location


def job_counts(jobs: DataFrame, industries: DataFrame) -> DataFrame:
    """Jobs by ``year, municipality, cultural, domain``; those without a known place have ``placed`` false and no municipality."""
    placed = F.col("id_municipio").isNotNull() & ~F.col("sigla_uf").eqNullSafe(UNKNOWN_STATE)
    coded = with_codes(jobs.select("ano", "sigla_uf", "id_municipio", "cnae_2_subclasse"), occupation=None)
    return coded.join(bounded_broadcast(direct_classes(industries)), "class_code", "left").groupBy(
        F.col("ano").cast("int").alias("year"), placed.alias("placed"), F.when(placed, F.col("id_municipio")).alias("municipality"),
        F.coalesce("is_cut_a", F.lit(False)).alias("cultural"), "domain").agg(F.count("*").alias("n_jobs"))


def specialisation(counts: DataFrame) -> DataFrame:
    """Location quotients of every municipality and cultural domain, from the placed rows of :func:`job_counts`.

    The quotient is the domain's weight among the municipality's jobs, divided by its
    weight among the country's jobs of the same year.
    """
    total = lambda *keys: F.sum("n_jobs").over(Window.partitionBy("year", *keys))
    return (counts.where("placed").withColumns({"n_jobs_all": total("municipality"), "country": total(), "of_domain": total("cultural", "domain")})
            .where("cultural").select(
                "year", "municipality", "domain", "n_jobs", "n_jobs_all", (F.lit(100.0) * F.col("n_jobs") / F.col("of_domain")).alias("pct_of_domain"),
                ((F.col("n_jobs") / F.col("n_jobs_all")) / (F.col("of_domain") / F.col("country"))).alias("quotient")))


def municipality_specialisation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each cultural domain's weight in a municipality's formal jobs against its weight in the country, by year.

    Jobs without a municipality or with an unknown state are in no count. How many
    those are, per year, is stored as ``left_out`` in the new folder ``out_dir`` (by
    default one in the shared folder), beside the result.
    """
    root = out_dir or scratch_location(spark, "municipality_specialisation")
    job_counts(read_table(spark, data_dir, "jobs_raw"), read_table(spark, data_dir, "industry_codes")).write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")
    counts.groupBy("year").agg(F.coalesce(F.sum(F.when(~F.col("placed"), F.col("n_jobs"))), F.lit(0)).alias("n_left_out"),
                               F.sum("n_jobs").alias("n_jobs")).write.parquet(f"{root}/left_out")
    specialisation(counts).write.parquet(f"{root}/specialisation")
    return spark.read.parquet(f"{root}/specialisation")


def pay_gaps(jobs: DataFrame, deflators: DataFrame) -> DataFrame:
    """Median real pay and pay ratios per year and work group.

    ``jobs`` has one row per job: ``year, is_cut_a, is_cut_b, pay, sexo, raca_cor``;
    ``deflators`` has ``year, factor``. All five medians come from one distributed selection.
    """
    keys = ["year", "work_group"]
    group = (F.when(F.col("is_cut_a") & F.col("is_cut_b"), "both").when(F.col("is_cut_a"), "industry")
             .when(F.col("is_cut_b"), "occupation").otherwise("neither"))
    pay, woman, black = F.col("pay"), F.col("sexo").isin(WOMEN_CODES), F.col("raca_cor").isin(BLACK_OR_MIXED_CODES)
    rows = jobs.select("year", group.alias("work_group"), "pay", F.when(woman, pay).alias("women"), F.when(~woman, pay).alias("not_women"),
                       F.when(black, pay).alias("black"), F.when(~black, pay).alias("not_black"))
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n_jobs"))
    medians = ranked_medians(rows, keys, {f"m_{c}": c for c in ("pay", "women", "not_women", "black", "not_black")})
    return counts.join(medians, keys, "left").join(deflators.select("year", "factor"), "year", "left").select(
        *keys, "n_jobs", (F.lit(100.0) * F.col("n_jobs") / F.sum("n_jobs").over(Window.partitionBy("year"))).alias("pct_of_jobs"),
        (F.col("m_pay") * F.col("factor")).alias("median_pay_real"), F.try_divide("m_women", "m_not_women").alias("women_pay_ratio"),
        F.try_divide("m_black", "m_not_black").alias("black_mixed_pay_ratio"))


def cultural_pay_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real pay, and its gaps by sex and race, of cultural workers inside and outside cultural industries and of all others."""
    jobs, _, industries, occupations = read_microdata(spark, data_dir)
    flagged = flag_cuts(with_codes(jobs), industries, occupations).select(
        F.col("ano").cast("int").alias("year"), "is_cut_a", "is_cut_b", F.col("valor_remuneracao_media").alias("pay"), "sexo", "raca_cor")
    return pay_gaps(flagged, materialize(cpi_deflators(spark, data_dir), "deflators"))
