-- Establishments of cultural classes with integer head counts.
WITH e AS (
    SELECT *, CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END AS subclass
    FROM establishments_raw
)
SELECT CAST(ano AS INTEGER) AS year, sigla_uf AS state, id_municipio AS municipality, subclass,
       substr(subclass, 1, 5) AS class_code,
       CASE WHEN regexp_full_match(trim(quantidade_vinculos_ativos), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(trunc(CAST(trim(quantidade_vinculos_ativos) AS DOUBLE)) AS BIGINT) ELSE 0 END AS jobs_active,
       CASE WHEN regexp_full_match(trim(quantidade_vinculos_clt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(trunc(CAST(trim(quantidade_vinculos_clt) AS DOUBLE)) AS BIGINT) ELSE 0 END AS jobs_clt,
       CASE WHEN regexp_full_match(trim(quantidade_vinculos_estatutarios), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(trunc(CAST(trim(quantidade_vinculos_estatutarios) AS DOUBLE)) AS BIGINT) ELSE 0 END AS jobs_statutory,
       CAST(indicador_simples AS INTEGER) AS indicador_simples,
       CAST(indicador_atividade_ano AS INTEGER) AS indicador_atividade_ano,
       CAST(indicador_rais_negativa AS INTEGER) AS indicador_rais_negativa
FROM e
WHERE substr(subclass, 1, 5) IN (SELECT cnae_2_subclasse FROM industry_codes WHERE relacao_cultura = 'direct')
