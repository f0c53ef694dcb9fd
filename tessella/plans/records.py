"""JSON-lines project records: typed table, quarantine of malformed lines,
sponsor edges and a key profile.

Lines are parsed inside the JVM without a declared schema, so keys may differ
from line to line: once into a ``map<string,string>`` whose values are the raw
text of each top-level field (nested values become compact JSON text in their
written key order, non-ASCII characters unescaped), and once into Spark's
``VARIANT`` type, which tells objects from other JSON and numbers from text.
A line that is not a JSON object is malformed: it is set aside with its file
and line number, never dropped silently.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.numbers import decimal_comma_number
from tessella.session import read_table, scratch_location

log = logging.getLogger(__name__)

# Text fields of a record: output column -> JSON key.
TEXT_FIELDS = {"pronac": "PRONAC", "nome": "nome", "area": "area", "segmento": "segmento", "uf": "UF",
               "municipio": "municipio", "data_inicio": "data_inicio", "situacao": "situacao"}
AMOUNT_FIELDS = {"valor_solicitado": "valor_solicitado", "valor_captado": "valor_captado"}
NESTED_FIELDS = {"incentivadores": "incentivadores", "proponente": "proponente"}

RECORD_COLUMNS = ["record_id", "source_file", "line_no", "pronac", "nome", "area", "segmento", "uf", "municipio",
                  "valor_solicitado", "valor_captado", "data_inicio", "situacao", "incentivadores", "proponente",
                  "resumo"]


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


class MalformedLineError(ValueError):
    """Strict loading met a line that is not a JSON object."""


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def blank(line) -> Column:
    return F.col(line).rlike(r"(?U)^\s*$")


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_v`` (the parsed value) and ``_status``: ``blank``, ``malformed`` or ``ok``.

    An object may repeat a key; its last value counts.
    """
    conf = lines.sparkSession.conf
    before = conf.get(REPEATED_KEYS, "false")
    conf.set(REPEATED_KEYS, "true")  # read when the expression is resolved, so it is needed here only
    try:
        out = lines.withColumns({"_v": F.try_parse_json(F.col(line)), "_m": F.from_json(F.col(line), "map<string,string>")})
    finally:
        conf.set(REPEATED_KEYS, before)
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    status = F.when(blank(line), F.lit("blank")).when(is_obj, F.lit("ok")).otherwise(F.lit("malformed"))
    return out.withColumn("_status", status)


def json_text(v: Column, key: str) -> Column:
    """A field of a parsed variant as text (a string as is, other values as JSON text)."""
    return F.try_variant_get(v, _path(key), "string")


def field_text(key: str) -> Column:
    """A top-level field as written: strings unquoted, nested values as compact JSON text; NULL when absent or null."""
    return F.try_element_at(F.filter(F.map_entries("_m"), lambda e: e["key"] == key), F.lit(-1))["value"]


def json_number(v: Column, key: str) -> Column:
    """A JSON number as a double, else NULL."""
    value = F.try_variant_get(v, _path(key), "variant")
    kind = F.schema_of_variant(value)
    number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return F.when(number, F.try_variant_get(value, "$", "double"))


def json_amount(v: Column, key: str) -> Column:
    """A JSON number as a double, a text read under the decimal-comma rule, else NULL."""
    value = F.try_variant_get(v, _path(key), "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.coalesce(json_number(v, key), decimal_comma_number(text))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``_status``: the typed record columns of well-formed lines, the ``line`` itself of malformed ones."""
    p = parse_lines(lines)
    v = F.col("_v")
    ok = F.col("_status") == "ok"
    cols = {**{n: field_text(k) for n, k in TEXT_FIELDS.items()},
            **{n: json_amount(v, k) for n, k in AMOUNT_FIELDS.items()},
            **{n: field_text(k) for n, k in NESTED_FIELDS.items()},
            "resumo": field_text("resumo")}
    return p.withColumns({n: F.when(ok, c) for n, c in cols.items()}).select(
        *RECORD_COLUMNS, "_status", F.when(F.col("_status") == "malformed", F.col("line")).alias("line"))


def records_table(lines: DataFrame) -> DataFrame:
    """Typed records of the well-formed lines (repeated lines kept)."""
    return typed_lines(lines).where(F.col("_status") == "ok").select(*RECORD_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed non-blank lines with their position, exactly as loaded."""
    return parse_lines(lines).where(F.col("_status") == "malformed").select("record_id", "source_file", "line_no", "line")


def line_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines skipped, malformed lines set aside.

    ``lines`` may be raw lines or lines that already carry ``_status``.
    """
    p = lines if "_status" in lines.columns else parse_lines(lines)
    return p.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"),
                                        F.count_if(F.col("_status") == "blank").alias("n_blank"),
                                        F.count_if(F.col("_status") == "malformed").alias("n_malformed"))


def require_well_formed(lines: DataFrame) -> None:
    """Strict mode: fail on the first malformed line (by file, then line number).

    ``lines`` may be raw lines or lines that already carry ``_status``.
    """
    p = lines if "_status" in lines.columns else parse_lines(lines)
    first = (p.where(F.col("_status") == "malformed")
             .agg(F.min(F.struct("source_file", "line_no")).alias("f")).first()["f"])
    if first is not None:
        raise MalformedLineError(f"malformed line {first['line_no']} in {first['source_file']}")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "project_records")


def project_records_table(spark: SparkSession, data_dir: str, strict: bool = False,
                          out_dir: str | None = None) -> DataFrame:
    """Typed project records; malformed lines are quarantined and counted.

    Lines are parsed once into the table ``lines`` of the new folder ``out_dir``
    (by default one in the shared folder). Beside it stand ``quarantine``, the
    malformed lines with file and line number, and ``report``, the lines read,
    skipped and set aside per file.
    """
    root = out_dir or scratch_location(spark, "project_records")
    typed_lines(read_lines(spark, data_dir)).write.parquet(f"{root}/lines")
    typed = spark.read.parquet(f"{root}/lines")
    if strict:
        require_well_formed(typed)
    typed.where("_status = 'malformed'").select("record_id", "source_file", "line_no", "line").write.parquet(f"{root}/quarantine")
    line_report(typed).write.parquet(f"{root}/report")
    log.info("project records, quarantined lines and line counts are in %s", root)
    return typed.where(F.col("_status") == "ok").select(*RECORD_COLUMNS)


def project_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(read_lines(spark, data_dir))


def sponsor_edges(lines: DataFrame) -> DataFrame:
    """Sponsor -> project edges from the nested sponsor lists (1-based position)."""
    ok = parse_lines(lines).where(F.col("_status") == "ok")
    sponsors = F.try_variant_get(F.col("_v"), _path("incentivadores"), "array<variant>")
    e = ok.select("record_id", field_text("PRONAC").alias("pronac"),
                  F.posexplode(sponsors).alias("_pos", "_s"))
    return e.select("record_id", (F.col("_pos") + 1).cast("int").alias("position"), "pronac",
                    json_text(F.col("_s"), "nome").alias("sponsor_name"),
                    json_text(F.col("_s"), "tipo").alias("sponsor_type"),
                    json_number(F.col("_s"), "valor").alias("amount"))


def project_sponsor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return sponsor_edges(read_lines(spark, data_dir))


def key_profile(lines: DataFrame) -> DataFrame:
    """Per top-level key: objects holding it, and how often its value is null, text, number or nested."""
    ok = parse_lines(lines).where(F.col("_status") == "ok")
    kv = ok.select(F.explode(F.variant_get("_v", "$", "map<string,variant>")).alias("field", "value"))
    kind = F.schema_of_variant("value")
    number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return kv.groupBy("field").agg(F.count(F.lit(1)).alias("n_present"), F.count_if(kind == "VOID").alias("n_null"),
                                   F.count_if(kind == "STRING").alias("n_text"), F.count_if(number).alias("n_number"),
                                   F.count_if(nested).alias("n_nested"))


def project_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_profile(read_lines(spark, data_dir))
