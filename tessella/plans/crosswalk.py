"""The domain crosswalk: bundles, spine coverage, pre-publication checks, and
trade tagged with spine domains."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators.crosswalk import explode_bundles, spine_coverage as coverage, spine_domains
from tessella.operators.quality import check_unique, report_from_rules
from tessella.session import materialize, read_table

log = logging.getLogger(__name__)

# Allowed mapping confidence values, strongest first.
CONFIDENCE_LEVELS = ["exact", "good", "approximate", "no-equivalent"]
NO_EQUIVALENT = "no-equivalent"
# Schemas that are not source classifications for coverage purposes.
NON_SOURCE_SCHEMAS = ["spine", "trade_goods", "trade_services"]
GOODS_SCHEMA = "trade_goods"


def read_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crosswalk_codes")


def crosswalk_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk domains exploded into members, classed and checked against the spine."""
    cw = read_crosswalk(spark, data_dir)
    return explode_bundles(cw).select("source_schema", "source_code", "member_no", "domain_kind", "member",
                                      "on_spine", "mapping_confidence")


def spine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which spine domains the source classifications reach, and which stay unreached."""
    cw = read_crosswalk(spark, data_dir)
    spine = spine_domains(cw)
    members = explode_bundles(cw, spine=spine).where(~F.col("source_schema").isin(NON_SOURCE_SCHEMAS))
    return coverage(members, spine)


def crosswalk_report(cw: DataFrame) -> DataFrame:
    """Key, vocabulary, NULL-rule and spine-membership checks of the crosswalk."""
    members = explode_bundles(cw)
    conf = F.col("mapping_confidence")
    row_rules = report_from_rules(cw, {
        "confidence_vocabulary": conf.isin(CONFIDENCE_LEVELS),
        "null_rule": F.col("spine_domain").isNull() == (conf == NO_EQUIVALENT),
    })
    singles = report_from_rules(members.where(F.col("domain_kind") == "single"),
                                {"single_on_spine": F.col("on_spine")})
    bundles = report_from_rules(members.where(F.col("domain_kind") == "bundle"),
                                {"bundle_members_on_spine": F.col("on_spine")})
    keys = check_unique(cw, ["source_schema", "source_code"], "unique_key")
    return keys.unionByName(row_rules).unionByName(singles).unionByName(bundles)


def crosswalk_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check report; the crosswalk is published only when every check passes."""
    from tessella.session import scratch_location
    from tessella.sinks.parquet import write_parquet
    cw = read_crosswalk(spark, data_dir)
    report = materialize(crosswalk_report(cw), "crosswalk_report")
    if report.where(~F.col("passed")).limit(1).count() == 0:
        write_parquet(cw, scratch_location(spark, "crosswalk"), order=["source_schema", "source_code"])
    else:
        log.warning("crosswalk not published: %s", [r["check"] for r in report.where(~F.col("passed")).collect()])
    return report


def trade_by_spine_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """World trade of goods categories with a single, reliable domain, totalled by domain.

    Bundles, inseparable and unmapped categories are left out, never split.
    """
    from tessella.operators.joins import bounded_broadcast
    from tessella.plans.trade import WORLD, read_trade
    cw = explode_bundles(read_crosswalk(spark, data_dir)).where(
        (F.col("source_schema") == GOODS_SCHEMA) & (F.col("domain_kind") == "single")
        & F.col("mapping_confidence").isin("exact", "good"))
    tags = bounded_broadcast(cw.select(F.col("source_code").alias("product"), F.col("member").alias("domain"),
                                       "mapping_confidence"))
    t = read_trade(spark, data_dir).where(F.col("partner") == WORLD).join(tags, "product", "inner")
    out = t.groupBy("year", "economy", "flow", "domain").agg(
        F.sum("value").alias("total"), F.count_distinct("product").alias("n_products"),
        F.max((F.col("mapping_confidence") == "good").cast("int")).alias("_good"))
    return out.select("year", "economy", "flow", "domain", "total", "n_products",
                      F.when(F.col("_good") == 1, F.lit("good")).otherwise(F.lit("exact")).alias("min_confidence"))


def directory_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve classification entries to the goods categories their trade pointer names.

    Entries of the source classifications point at a goods category through
    ``trade_code``; several entries may share a category, and a NULL pointer
    matches nothing. Unlinked entries are listed with ``linked`` false.
    """
    from tessella.operators.joins import directory_link as link
    cw = read_crosswalk(spark, data_dir)
    directory = cw.where(F.col("source_schema") != GOODS_SCHEMA).select(
        "source_schema", "source_code", "source_label", "trade_code")
    facts = cw.where(F.col("source_schema") == GOODS_SCHEMA).select(
        F.col("source_code").alias("category"), F.col("source_label").alias("category_label"),
        F.col("spine_domain").alias("category_domain"))
    linked, unlinked = link(directory, facts, "trade_code", "category")
    linked = linked.withColumn("linked", F.lit(True))
    unlinked = unlinked.withColumns({"category": F.lit(None).cast("string"),
                                     "category_label": F.lit(None).cast("string"),
                                     "category_domain": F.lit(None).cast("string"), "linked": F.lit(False)})
    return linked.unionByName(unlinked)
