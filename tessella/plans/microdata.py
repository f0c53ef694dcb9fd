"""Employment microdata: population cuts by classification code and the
year x state x municipality x industry-class panel.

The panel answers: per year, municipality and industry class, how many
cultural jobs and establishments are there, what is median pay, and who holds
the jobs. Cut A is jobs in cultural industry classes (the ``direct`` part of
the industry list); cut B is jobs in cultural occupations. A job in both cuts
is one row with two flags, never two rows.

Job rows have no identifier: equal rows are separate jobs, so nothing here
deduplicates them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.codes import code_prefix, pad_code
from tessella.functions.numbers import truncated_int
from tessella.operators.aggregates import group_medians, ranked_medians, share_of
from tessella.operators.filters import project_contract, require_columns
from tessella.operators.joins import attach_counts, bounded_broadcast, fits_broadcast, null_safe_join
from tessella.operators.quality import check_unique, report_from_rules, require_passed
from tessella.session import intermediates, materialize, read_table

# The 31 columns a job file must carry, in the order they are published.
JOB_COLUMNS = [
    "ano", "sigla_uf", "id_municipio", "id_municipio_trabalho", "cnae_2_subclasse", "cbo_2002", "idade",
    "quantidade_horas_contratadas", "sexo", "raca_cor", "tipo_vinculo", "valor_remuneracao_media",
    "valor_remuneracao_dezembro", "valor_salario_contratual", "tempo_emprego", "mes_admissao",
    "mes_desligamento", "indicador_trabalho_intermitente", "indicador_trabalho_parcial", "indicador_simples",
    "indicador_portador_deficiencia", "vinculo_ativo_3112", "grau_instrucao_apos_2005", "nacionalidade",
    "tipo_salario", "tipo_admissao", "motivo_desligamento", "causa_desligamento_1", "tamanho_estabelecimento",
    "tipo_estabelecimento", "natureza_juridica",
]

# Personal identifiers that must never be published.
FORBIDDEN_IDENTIFIERS = ["cpf", "pis", "nome", "id_pessoa", "cnpj"]

# Codes counted in the workforce shares; matched exactly as text.
WOMEN_CODES = ["F", "Feminino", "feminino", "2"]
BLACK_OR_MIXED_CODES = ["preta", "parda", "Preta", "Parda", "2", "4"]
STANDARD_CONTRACT_CODES = ["10", "15", "20", "25"]

# Widths of the padded codes and the prefix lengths of their levels.
INDUSTRY_WIDTH, CLASS_LEN, DIVISION_LEN = 7, 5, 2
OCCUPATION_WIDTH, FAMILY_LEN, SUBGROUP_LEN, MAJOR_GROUP_LEN = 6, 4, 2, 1

UNKNOWN_STATE = "IGNORADO"

# Columns the panel reads from the establishment file and the two code lists.
ESTABLISHMENT_KEYS = ["ano", "sigla_uf", "id_municipio", "cnae_2_subclasse"]
INDUSTRY_LIST_COLUMNS = ["cnae_2_subclasse", "relacao_cultura", "siic_dominio"]
OCCUPATION_LIST_COLUMNS = ["cbo_familia"]

PANEL_KEYS = ["year", "state", "municipality", "class_code"]
PANEL_COLUMNS = [
    "year", "state", "municipality", "class_code", "division", "domain", "n_establishments", "n_jobs",
    "n_jobs_cut_b", "median_pay", "median_pay_december", "median_hours", "median_age", "share_women",
    "share_black_mixed", "share_standard_contract", "share_intermittent", "share_part_time",
]


def direct_classes(industries: DataFrame) -> DataFrame:
    """Cultural industry classes: ``class_code, domain, is_cut_a``.

    One row per class; should a class be listed twice, its alphabetically
    first domain is kept, so the result never depends on row order.
    """
    return (industries.where(F.col("relacao_cultura") == "direct")
            .groupBy(F.col("cnae_2_subclasse").alias("class_code")).agg(F.min("siic_dominio").alias("domain"))
            .withColumn("is_cut_a", F.lit(True)))


def cultural_families(occupations: DataFrame) -> DataFrame:
    """Cultural occupation families: ``family, is_cut_b``."""
    return (occupations.select(F.col("cbo_familia").alias("family")).dropDuplicates(["family"])
            .withColumn("is_cut_b", F.lit(True)))


def with_codes(df: DataFrame, industry: str = "cnae_2_subclasse", occupation: str | None = "cbo_2002") -> DataFrame:
    """Padded codes and their levels (subclass, class, division; occupation, family, ...)."""
    out = df.withColumn("subclass", pad_code(industry, INDUSTRY_WIDTH))
    out = out.withColumns({"class_code": code_prefix("subclass", CLASS_LEN),
                           "division": code_prefix("subclass", DIVISION_LEN)})
    if occupation:
        out = out.withColumn("occupation", pad_code(occupation, OCCUPATION_WIDTH))
        out = out.withColumns({"family": code_prefix("occupation", FAMILY_LEN),
                               "subgroup": code_prefix("occupation", SUBGROUP_LEN),
                               "major_group": code_prefix("occupation", MAJOR_GROUP_LEN)})
    return out


def flag_cuts(df: DataFrame, industries: DataFrame, occupations: DataFrame | None,
              classes: DataFrame | None = None, families: DataFrame | None = None) -> DataFrame:
    """Add never-NULL ``is_cut_a`` / ``is_cut_b`` by broadcast lookups of the (size-checked) code lists.

    ``classes`` and ``families`` may be passed when the caller already checked them.
    """
    classes = classes if classes is not None else bounded_broadcast(direct_classes(industries).select("class_code", "is_cut_a"))
    out = df.join(classes, "class_code", "left").withColumn("is_cut_a", F.coalesce("is_cut_a", F.lit(False)))
    if occupations is not None:
        families = families if families is not None else bounded_broadcast(cultural_families(occupations))
        out = out.join(families, "family", "left").withColumn("is_cut_b", F.coalesce("is_cut_b", F.lit(False)))
    return out


def cut_a_establishments(establishments: DataFrame, industries: DataFrame,
                         classes: DataFrame | None = None) -> DataFrame:
    """Establishment rows of cultural classes, keyed like the panel."""
    e = with_codes(establishments, occupation=None)
    classes = classes if classes is not None else bounded_broadcast(direct_classes(industries).select("class_code", "is_cut_a"))
    e = e.join(classes.select("class_code"), "class_code", "left_semi")
    return e.select(F.col("ano").cast("int").alias("year"), F.col("sigla_uf").alias("state"),
                    F.col("id_municipio").alias("municipality"), "class_code")


def build_panel(jobs: DataFrame, establishments: DataFrame, industries: DataFrame,
                occupations: DataFrame) -> DataFrame:
    """The employment panel as a plan (no write).

    The cut-A rows, projected to the columns the panel uses, are stored in the
    shared folder first: they are a small share of all jobs, and the aggregates
    read them instead of scanning the job table again. Counts and shares are
    algebraic, with map-side partial aggregation; exact medians come from
    distributed selection (see ``ranked_medians``) and are joined to them. Establishments are counted per key before the null-safe join, and
    the class domain is looked up after aggregation, so every join sees one
    row per key on each side.
    """
    require_columns({"jobs_raw": (jobs, JOB_COLUMNS), "establishments_raw": (establishments, ESTABLISHMENT_KEYS),
                     "industry_codes": (industries, INDUSTRY_LIST_COLUMNS),
                     "occupation_codes": (occupations, OCCUPATION_LIST_COLUMNS)})
    jobs = project_contract(jobs, JOB_COLUMNS, FORBIDDEN_IDENTIFIERS)
    dim = direct_classes(industries)
    small = fits_broadcast(dim)
    classes = F.broadcast(dim.select("class_code", "is_cut_a")) if small else dim.select("class_code", "is_cut_a")
    families = bounded_broadcast(cultural_families(occupations))
    j = flag_cuts(with_codes(jobs), industries, occupations, classes, families).where(F.col("is_cut_a"))
    j = j.select(F.col("ano").cast("int").alias("year"), F.col("sigla_uf").alias("state"),
                 F.col("id_municipio").alias("municipality"), "class_code", "is_cut_b",
                 "valor_remuneracao_media", "valor_remuneracao_dezembro", "quantidade_horas_contratadas",
                 "idade", "sexo", "raca_cor", "tipo_vinculo", "indicador_trabalho_intermitente",
                 "indicador_trabalho_parcial")
    j = materialize(j, "panel_cut_a_rows", rebalance=True)
    counts = [
        F.count(F.lit(1)).alias("n_jobs"), F.count_if(F.col("is_cut_b")).alias("n_jobs_cut_b"),
        share_of("sexo", WOMEN_CODES).alias("share_women"),
        share_of("raca_cor", BLACK_OR_MIXED_CODES).alias("share_black_mixed"),
        share_of("tipo_vinculo", STANDARD_CONTRACT_CODES).alias("share_standard_contract"),
        F.avg(F.col("indicador_trabalho_intermitente").cast("double")).alias("share_intermittent"),
        F.avg(F.col("indicador_trabalho_parcial").cast("double")).alias("share_part_time"),
    ]
    medians = {"median_pay": "valor_remuneracao_media", "median_pay_december": "valor_remuneracao_dezembro",
               "median_hours": "quantidade_horas_contratadas", "median_age": "idade"}
    panel = null_safe_join(j.groupBy(*PANEL_KEYS).agg(*counts), ranked_medians(j, PANEL_KEYS, medians), PANEL_KEYS, "left")
    panel = attach_counts(panel, cut_a_establishments(establishments, industries, classes), PANEL_KEYS,
                          "n_establishments")
    domains = dim.select("class_code", "domain")
    panel = panel.join(F.broadcast(domains) if small else domains, "class_code", "left")
    panel = panel.withColumn("division", code_prefix("class_code", DIVISION_LEN))
    return panel.select(*PANEL_COLUMNS)


def panel_quality_report(panel: DataFrame, n_cut_a_jobs: int) -> DataFrame:
    """Checks run on the panel before it is published."""
    rules = report_from_rules(panel, {
        "shares_in_unit_range": F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in (
            "share_women", "share_black_mixed", "share_standard_contract", "share_intermittent",
            "share_part_time")]) <= 1.0,
        "cut_b_within_jobs": F.col("n_jobs_cut_b") <= F.col("n_jobs"),
        "jobs_positive": F.col("n_jobs") > 0,
    })
    total = panel.agg(F.lit("jobs_add_up").alias("check"), F.count(F.lit(1)).alias("observed"),
                      F.abs(F.coalesce(F.sum("n_jobs"), F.lit(0)) - F.lit(n_cut_a_jobs)).alias("violations"))
    total = total.withColumn("passed", F.col("violations") == 0)
    return rules.unionByName(check_unique(panel, PANEL_KEYS, "unique_key")).unionByName(total)


def read_microdata(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "jobs_raw"), read_table(spark, data_dir, "establishments_raw"),
            read_table(spark, data_dir, "industry_codes"), read_table(spark, data_dir, "occupation_codes"))


def publish_panel(spark: SparkSession, jobs: DataFrame, establishments: DataFrame, industries: DataFrame,
                  occupations: DataFrame, target: str) -> DataFrame:
    """Build, check, write partitioned by year, and read the panel back.

    The panel is stored in the shared folder so that the checks and the
    write reuse one computation and a lost executor does not replay the scan;
    that table and the panel's other intermediates are removed once the
    published table is written.
    """
    from tessella.sinks.parquet import write_partitioned
    with intermediates(spark):
        panel = materialize(build_panel(jobs, establishments, industries, occupations), "panel_checked")
        n_cut_a = flag_cuts(with_codes(jobs, occupation=None), industries, None).where(F.col("is_cut_a")).count()
        require_passed(panel_quality_report(panel, n_cut_a), "panel checks")
        write_partitioned(panel, target, ["year"], cluster="balanced")
        types = {c: panel.schema[c].dataType for c in PANEL_COLUMNS}
        built = panel.count()
    back = spark.read.parquet(target)
    if (stored := back.count()) != built:
        raise RuntimeError(f"{target} holds {stored} of {built} panel rows")
    return back.select(*[F.col(c).cast(types[c]) for c in PANEL_COLUMNS])


def employment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: the cultural employment panel, written partitioned by year."""
    from tessella.session import scratch_location
    return publish_panel(spark, *read_microdata(spark, data_dir), scratch_location(spark, "employment_panel"))


# ---------------------------------------------------------------- extracts

EXTRACT_COLUMNS = ["year", "state", "municipality", "subclass", "class_code", "division", "occupation", "family",
                   "subgroup", "major_group", "is_cut_a", "is_cut_b", "pay", "age", "admission_month",
                   "hired_in_year"]
ESTABLISHMENT_COLUMNS = ["year", "state", "municipality", "subclass", "class_code", "jobs_active", "jobs_clt",
                         "jobs_statutory", "indicador_simples", "indicador_atividade_ano", "indicador_rais_negativa"]
HEAD_COUNTS = {"jobs_active": "quantidade_vinculos_ativos", "jobs_clt": "quantidade_vinculos_clt",
               "jobs_statutory": "quantidade_vinculos_estatutarios"}


def admission_month(raw) -> "F.Column":
    """Admission month read as a number and truncated; -1 when unreadable or NULL."""
    return truncated_int(raw, -1, "int")


def build_job_extract(jobs: DataFrame, industries: DataFrame, occupations: DataFrame) -> DataFrame:
    """Jobs in cut A or cut B (each row once), with code levels, flags and coerced measures."""
    jobs = project_contract(jobs, JOB_COLUMNS, FORBIDDEN_IDENTIFIERS)
    j = flag_cuts(with_codes(jobs), industries, occupations).where(F.col("is_cut_a") | F.col("is_cut_b"))
    month = admission_month("mes_admissao")
    return j.select(F.col("ano").cast("int").alias("year"), F.col("sigla_uf").alias("state"),
                    F.col("id_municipio").alias("municipality"), "subclass", "class_code", "division",
                    "occupation", "family", "subgroup", "major_group", "is_cut_a", "is_cut_b",
                    F.col("valor_remuneracao_media").alias("pay"), F.col("idade").cast("int").alias("age"),
                    month.alias("admission_month"), month.between(1, 12).alias("hired_in_year"))


def build_establishment_extract(establishments: DataFrame, industries: DataFrame) -> DataFrame:
    """Establishments of cultural classes with head counts made integers (unreadable -> 0)."""
    e = with_codes(establishments, occupation=None)
    e = e.join(bounded_broadcast(direct_classes(industries).select("class_code")), "class_code", "left_semi")
    return e.select(F.col("ano").cast("int").alias("year"), F.col("sigla_uf").alias("state"),
                    F.col("id_municipio").alias("municipality"), "subclass", "class_code",
                    *[truncated_int(src, 0, "bigint").alias(name) for name, src in HEAD_COUNTS.items()],
                    F.col("indicador_simples").cast("int"), F.col("indicador_atividade_ano").cast("int"),
                    F.col("indicador_rais_negativa").cast("int"))


def _write_and_read(spark: SparkSession, df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    from tessella.sinks.parquet import write_partitioned
    write_partitioned(df, target, ["year"], cluster="balanced")
    back = spark.read.parquet(target)
    return back.select(*[F.col(c).cast(df.schema[c].dataType) for c in columns])


def cultural_jobs_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-partitioned extract of cultural jobs, read back from storage."""
    from tessella.session import scratch_location
    jobs, _, industries, occupations = read_microdata(spark, data_dir)
    target = scratch_location(spark, "cultural_jobs")
    refresh_years(target, {"jobs_extract": lambda years: build_job_extract(jobs.where(F.col("ano").isin(years)), industries, occupations)},
                  _years_of(jobs))
    return spark.read.parquet(f"{target}/jobs_extract").withColumn("year", F.col("year").cast("int")).select(*EXTRACT_COLUMNS)


def cultural_establishments_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-partitioned extract of cultural establishments, read back from storage."""
    from tessella.session import scratch_location
    _, est, industries, _ = read_microdata(spark, data_dir)
    return _write_and_read(spark, build_establishment_extract(est, industries),
                           scratch_location(spark, "cultural_establishments"), ESTABLISHMENT_COLUMNS)


# ------------------------------------------------------------ incremental build

def _years_of(jobs: DataFrame) -> list[int]:
    return [r[0] for r in jobs.select(F.col("ano").cast("int")).distinct().collect()]


def refresh_years(target: str, outputs: dict[str, Callable[[list[int]], DataFrame]], years: list[int], refresh: bool = False) -> list[int]:
    """Build the unfinished ``years`` of every output under ``target`` and return them.

    ``outputs`` maps a folder name to a function that builds the rows of given years.
    A year is finished when every output has its partition and a marker says
    so. Years to rebuild (unfinished ones, or all with ``refresh``) lose that
    marker first and get it back last, so a restart after a stop part-way
    repeats them. They replace exactly their own partitions; a year without
    rows in an output gets an empty one.
    """
    from tessella.sinks.parquet import mark_finished, replace_partitions, unfinished_values
    spark = SparkSession.active()
    marker = f"{target.rstrip('/')}/_finished_years"
    folders = {name: f"{target.rstrip('/')}/{name}" for name in outputs}
    todo = unfinished_values(spark, list(folders.values()), marker, "year", years, refresh)
    if not todo:
        return []
    mark_finished(spark, marker, "year", todo, finished=False)
    for name, build in outputs.items():
        with intermediates(spark):
            replace_partitions(build(todo), folders[name], ["year"], values=todo, cluster="balanced")
    mark_finished(spark, marker, "year", todo)
    return todo


def refresh_panel_years(spark: SparkSession, jobs: DataFrame, establishments: DataFrame, industries: DataFrame,
                        occupations: DataFrame, target: str, refresh: bool = False,
                        row_limit: int | None = None, years: list[int] | None = None) -> list[int]:
    """Rebuild only the unfinished years of the panel and both extracts under ``target``.

    Finished years are neither read nor rewritten when ``years`` is given; without
    it the job table's year column is read to list them. With a ``row_limit``
    the build runs on so many jobs and writes to a scratch location instead of
    ``target``.
    """
    from tessella.session import scratch_location
    if row_limit is not None:
        jobs, target = jobs.limit(row_limit), scratch_location(spark, "trial_build")
    of = lambda table, wanted: table.where(F.col("ano").isin(wanted))
    return refresh_years(target, {
        "jobs_extract": lambda wanted: build_job_extract(of(jobs, wanted), industries, occupations),
        "establishments_extract": lambda wanted: build_establishment_extract(of(establishments, wanted), industries),
        "panel": lambda wanted: build_panel(of(jobs, wanted), of(establishments, wanted), industries, occupations),
    }, _years_of(jobs) if years is None else years, refresh)


def panel_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from an empty target, run again (which must skip every year), read the panel back."""
    from tessella.session import scratch_location
    inputs = read_microdata(spark, data_dir)
    target = scratch_location(spark, "panel_build")
    refresh_panel_years(spark, *inputs, target, row_limit=100)
    built = refresh_panel_years(spark, *inputs, target)
    again = refresh_panel_years(spark, *inputs, target, years=built)
    if again:
        raise RuntimeError(f"second run rebuilt years {again}")
    back = spark.read.parquet(f"{target}/panel")
    return back.select(F.col("year").cast("int"), "state", "municipality", "class_code", "n_jobs")


# ------------------------------------------------------------- quality figures

def jobs_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required and forbidden columns of the job file, checked from its schema."""
    from tessella.operators.filters import contract_report
    jobs = read_table(spark, data_dir, "jobs_raw")
    project_contract(jobs, JOB_COLUMNS, FORBIDDEN_IDENTIFIERS)  # stops here, naming every missing column
    return contract_report(jobs, JOB_COLUMNS, FORBIDDEN_IDENTIFIERS)


def cut_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: rows in each cut and both, NULL rates of the raw join keys, warning, states."""
    jobs, _, industries, occupations = read_microdata(spark, data_dir)
    j = flag_cuts(with_codes(jobs), industries, occupations)
    out = j.groupBy(F.col("ano").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_cut_a").alias("n_cut_a"),
        F.count_if("is_cut_b").alias("n_cut_b"), F.count_if(F.col("is_cut_a") & F.col("is_cut_b")).alias("n_both"),
        F.avg(F.col("id_municipio").isNull().cast("double")).alias("null_rate_municipality"),
        F.avg(F.col("cnae_2_subclasse").isNull().cast("double")).alias("null_rate_subclass"),
        F.avg(F.col("cbo_2002").isNull().cast("double")).alias("null_rate_occupation"),
        F.sort_array(F.collect_set("sigla_uf")).alias("states"))
    warn = F.greatest("null_rate_municipality", "null_rate_subclass", "null_rate_occupation") > 0.01
    return out.withColumn("warn", warn).select("year", "n_rows", "n_cut_a", "n_cut_b", "n_both",
                                               "null_rate_municipality", "null_rate_subclass",
                                               "null_rate_occupation", "warn", "states")


def unknown_state_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: jobs whose state is unknown, their share, and whether an adjusted series is needed."""
    from tessella.operators.filters import unknown_report
    jobs = read_table(spark, data_dir, "jobs_raw").withColumn("year", F.col("ano").cast("int"))
    return unknown_report(jobs, "sigla_uf", [UNKNOWN_STATE], "year").select(
        "year", "n_rows", "n_dropped", "pct_dropped", "needs_adjusted_series")


def panel_neighbour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years whose cut-A employment in a state falls far below the neighbouring years."""
    from tessella.operators.windows import neighbour_anomaly
    jobs, _, industries, _ = read_microdata(spark, data_dir)
    j = flag_cuts(with_codes(jobs, occupation=None), industries, None).where(F.col("is_cut_a"))
    series = j.groupBy(F.col("sigla_uf").alias("state"), F.col("ano").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("jobs"))
    return neighbour_anomaly(series, ["state"], "year", "jobs").select(
        "state", "year", "jobs", F.col("prev_value").alias("prev_jobs"), F.col("next_value").alias("next_jobs"),
        "flagged")


def pay_medians_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of pay, December pay, hours and age per year and state."""
    jobs = read_table(spark, data_dir, "jobs_raw").select(
        F.col("ano").cast("int").alias("year"), F.col("sigla_uf").alias("state"), "valor_remuneracao_media",
        "valor_remuneracao_dezembro", "quantidade_horas_contratadas", "idade")
    return group_medians(jobs, ["year", "state"], {
        "median_pay": "valor_remuneracao_media", "median_pay_december": "valor_remuneracao_dezembro",
        "median_hours": "quantidade_horas_contratadas", "median_age": "idade"})


def workforce_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of women, Black or mixed-race workers, standard contracts, intermittent and part-time work."""
    from tessella.operators.aggregates import group_shares
    jobs = read_table(spark, data_dir, "jobs_raw").withColumns(
        {"year": F.col("ano").cast("int"), "state": F.col("sigla_uf")})
    return group_shares(jobs, ["year", "state"], {
        "share_women": ("sexo", WOMEN_CODES), "share_black_mixed": ("raca_cor", BLACK_OR_MIXED_CODES),
        "share_standard_contract": ("tipo_vinculo", STANDARD_CONTRACT_CODES)},
        {"share_intermittent": "indicador_trabalho_intermitente", "share_part_time": "indicador_trabalho_parcial"})


def repeated_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct job records occur once, twice, ... per year (repeats are kept, only measured)."""
    from tessella.operators.quality import multiplicity_profile
    jobs = project_contract(read_table(spark, data_dir, "jobs_raw"), JOB_COLUMNS)
    out = multiplicity_profile(jobs, JOB_COLUMNS, ["ano"])
    return out.select(F.col("ano").cast("int").alias("year"), F.col("multiplicity").cast("long"),
                      "n_records", F.col("n_rows").cast("long"))


def code_hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw industry and occupation code seen, padded, with its ancestor levels and row count."""
    jobs = read_table(spark, data_dir, "jobs_raw")
    stacked = jobs.select(F.inline(F.array(
        F.struct(F.lit("industry").alias("system"), F.col("cnae_2_subclasse").alias("raw_code")),
        F.struct(F.lit("occupation").alias("system"), F.col("cbo_2002").alias("raw_code")))))
    counts = stacked.where(F.col("raw_code").isNotNull()).groupBy("system", "raw_code").agg(
        F.count(F.lit(1)).alias("n_rows"))
    ind = F.col("system") == "industry"
    padded = F.when(ind, pad_code("raw_code", INDUSTRY_WIDTH)).otherwise(pad_code("raw_code", OCCUPATION_WIDTH))
    out = counts.withColumn("padded", padded)
    return out.select("system", "raw_code", "padded",
                      F.when(ind, code_prefix("padded", CLASS_LEN)).otherwise(code_prefix("padded", FAMILY_LEN))
                      .alias("level1"),
                      code_prefix("padded", 2).alias("level2"),
                      F.when(~ind, code_prefix("padded", MAJOR_GROUP_LEN)).alias("level3"), "n_rows")


def admission_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw admission-month value, coerced, with its hired-in-year label and row count."""
    jobs = read_table(spark, data_dir, "jobs_raw")
    counts = jobs.groupBy(F.col("mes_admissao").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    month = admission_month("raw_value")
    return counts.select("raw_value", month.alias("month"), month.between(1, 12).alias("hired_in_year"), "n_rows")


def establishment_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments and active, standard and statutory jobs per year and state."""
    from tessella.functions.numbers import PLAIN_NUMBER
    est = read_table(spark, data_dir, "establishments_raw")
    bad = F.lit(False)
    for src in HEAD_COUNTS.values():
        bad = bad | (F.col(src).isNotNull() & ~F.coalesce(F.trim(F.col(src)).rlike(PLAIN_NUMBER), F.lit(False)))
    return est.groupBy(F.col("ano").cast("int").alias("year"), F.col("sigla_uf").alias("state")).agg(
        F.count(F.lit(1)).alias("n_establishments"),
        F.count_if(F.col("indicador_rais_negativa") == 1).alias("n_negative"),
        *[F.sum(truncated_int(src, 0, "bigint")).alias(name) for name, src in HEAD_COUNTS.items()],
        F.count_if(bad).alias("n_bad_counts"))


def municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state per municipality code (the most frequent known one), with row count and year span."""
    jobs = read_table(spark, data_dir, "jobs_raw").where(F.col("id_municipio").isNotNull())
    pairs = jobs.groupBy("id_municipio", "sigla_uf").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ano").alias("_first"), F.max("ano").alias("_last"))
    known = F.col("sigla_uf") != UNKNOWN_STATE
    return pairs.groupBy(F.col("id_municipio").alias("municipality")).agg(
        F.min_by(F.when(known, F.col("sigla_uf")), F.when(known, F.struct(-F.col("_n"), F.col("sigla_uf"))))
        .alias("state"),
        F.count(F.when(known, F.lit(1))).alias("n_states"), F.sum("_n").alias("n_rows"),
        F.min("_first").cast("int").alias("first_year"), F.max("_last").cast("int").alias("last_year"))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, total and mean of average pay per year and overall (year NULL)."""
    from tessella.operators.aggregates import period_totals as totals
    jobs = read_table(spark, data_dir, "jobs_raw").withColumn("year", F.col("ano").cast("int"))
    return totals(jobs, "year", "valor_remuneracao_media")


# Categorical columns profiled by value.
CATEGORICAL_COLUMNS = ["sexo", "raca_cor", "tipo_vinculo", "grau_instrucao_apos_2005", "nacionalidade",
                       "tipo_estabelecimento"]


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of the categorical columns per year, with distinct and NULL counts."""
    from tessella.operators.aggregates import value_counts
    jobs = read_table(spark, data_dir, "jobs_raw").withColumn("year", F.col("ano").cast("int"))
    out = value_counts(jobs, CATEGORICAL_COLUMNS, ["year"])
    return out.select("column", "year", "value", "n_rows", "n_distinct", F.col("n_null").cast("long"))
