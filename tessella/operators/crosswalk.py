"""Crosswalks from many classifications to one domain spine.

A mapping names a single domain, a bundle of domains joined by ``;`` or
``/``, an inseparable set (``Multiple ...``) or nothing (NULL). Bundles are
exploded into members for coverage questions, but amounts are never summed
across exploded members, which would count them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.operators.joins import bounded_broadcast

BUNDLE_SEPARATORS = r"[;/]"


def domain_kind(domain) -> Column:
    d = F.col(domain) if isinstance(domain, str) else domain
    return (F.when(d.isNull(), F.lit("none"))
            .when(d.startswith("Multiple"), F.lit("inseparable"))
            .when(d.contains(";") | d.contains("/"), F.lit("bundle"))
            .otherwise(F.lit("single")))


def spine_domains(crosswalk: DataFrame, schema_col: str = "source_schema", spine_schema: str = "spine",
                  domain: str = "spine_domain") -> DataFrame:
    """The spine: distinct domain values of the spine's own rows."""
    return (crosswalk.where(F.col(schema_col) == spine_schema).select(F.col(domain).alias("member"))
            .where(F.col("member").isNotNull()).distinct())


def explode_bundles(crosswalk: DataFrame, domain: str = "spine_domain", spine: DataFrame | None = None) -> DataFrame:
    """One row per mapping member: ``member_no`` (1-based, written order), ``domain_kind``,
    ``member`` (trimmed; NULL for none and inseparable) and ``on_spine`` (exact match)."""
    kind = domain_kind(domain)
    members = F.when(kind == "bundle", F.split(F.col(domain), BUNDLE_SEPARATORS)).when(
        kind == "single", F.array(F.col(domain))).otherwise(F.array(F.lit(None).cast("string")))
    out = crosswalk.withColumn("domain_kind", kind).select("*", F.posexplode(members).alias("_pos", "_raw"))
    out = out.withColumns({"member_no": (F.col("_pos") + 1).cast("int"), "member": F.trim("_raw")}).drop("_pos", "_raw")
    if spine is None:
        spine = spine_domains(crosswalk, domain=domain)
    flags = bounded_broadcast(spine.select("member", F.lit(True).alias("_on")))
    out = out.join(flags, "member", "left")
    on = F.when(F.col("member").isNotNull(), F.coalesce(F.col("_on"), F.lit(False)))
    return out.withColumn("on_spine", on).drop("_on")


def spine_coverage(members: DataFrame, spine: DataFrame, schema_col: str = "source_schema") -> DataFrame:
    """Per spine domain: reached, number of (row, member) matches and the sorted systems reaching it."""
    hits = (members.where(F.col("domain_kind").isin("single", "bundle"))
            .groupBy("member").agg(F.count(F.lit(1)).alias("n_mappings"),
                                   F.sort_array(F.collect_set(schema_col)).alias("systems")))
    out = spine.join(hits, "member", "left")
    return out.select(F.col("member").alias("domain"), F.col("n_mappings").isNotNull().alias("reached"),
                      F.coalesce("n_mappings", F.lit(0).cast("long")).alias("n_mappings"),
                      F.coalesce("systems", F.array().cast("array<string>")).alias("systems"))
