-- Establishments and head counts per year and state.
WITH e AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(quantidade_vinculos_ativos), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trunc(CAST(trim(quantidade_vinculos_ativos) AS DOUBLE)) AS BIGINT) ELSE 0 END AS a,
        CASE WHEN regexp_full_match(trim(quantidade_vinculos_clt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trunc(CAST(trim(quantidade_vinculos_clt) AS DOUBLE)) AS BIGINT) ELSE 0 END AS c,
        CASE WHEN regexp_full_match(trim(quantidade_vinculos_estatutarios), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trunc(CAST(trim(quantidade_vinculos_estatutarios) AS DOUBLE)) AS BIGINT) ELSE 0 END AS s,
        (quantidade_vinculos_ativos IS NOT NULL AND NOT regexp_full_match(trim(quantidade_vinculos_ativos), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        OR (quantidade_vinculos_clt IS NOT NULL AND NOT regexp_full_match(trim(quantidade_vinculos_clt), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        OR (quantidade_vinculos_estatutarios IS NOT NULL AND NOT regexp_full_match(trim(quantidade_vinculos_estatutarios), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS bad
    FROM establishments_raw
)
SELECT CAST(ano AS INTEGER) AS year, sigla_uf AS state, count(*) AS n_establishments,
       count(*) FILTER (WHERE indicador_rais_negativa = 1) AS n_negative,
       CAST(sum(a) AS BIGINT) AS jobs_active, CAST(sum(c) AS BIGINT) AS jobs_clt, CAST(sum(s) AS BIGINT) AS jobs_statutory,
       count(*) FILTER (WHERE bad) AS n_bad_counts
FROM e GROUP BY 1, 2
