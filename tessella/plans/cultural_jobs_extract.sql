-- Jobs in cut A or cut B with code levels, flags and coerced measures.
WITH j AS (
    SELECT *,
           CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END AS subclass,
           CASE WHEN length(cbo_2002) <= 6 THEN lpad(cbo_2002, 6, '0') ELSE cbo_2002 END AS occupation,
           CASE WHEN regexp_full_match(trim(mes_admissao), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trunc(CAST(trim(mes_admissao) AS DOUBLE)) AS INTEGER) ELSE -1 END AS admission_month
    FROM jobs_raw
), f AS (
    SELECT *, substr(subclass, 1, 5) AS class_code, substr(occupation, 1, 4) AS family FROM j
), g AS (
    SELECT *,
           coalesce(class_code IN (SELECT cnae_2_subclasse FROM industry_codes WHERE relacao_cultura = 'direct'), false) AS is_cut_a,
           coalesce(family IN (SELECT cbo_familia FROM occupation_codes), false) AS is_cut_b
    FROM f
)
SELECT CAST(ano AS INTEGER) AS year, sigla_uf AS state, id_municipio AS municipality, subclass, class_code,
       substr(subclass, 1, 2) AS division, occupation, family, substr(occupation, 1, 2) AS subgroup,
       substr(occupation, 1, 1) AS major_group, is_cut_a, is_cut_b, valor_remuneracao_media AS pay,
       CAST(idade AS INTEGER) AS age, admission_month, admission_month BETWEEN 1 AND 12 AS hired_in_year
FROM g WHERE is_cut_a OR is_cut_b
