-- Per-year cut sizes, overlap, NULL rates of the raw keys and the states seen.
WITH f AS (
    SELECT *,
           coalesce(substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5)
                    IN (SELECT cnae_2_subclasse FROM industry_codes WHERE relacao_cultura = 'direct'), false) AS a,
           coalesce(substr(CASE WHEN length(cbo_2002) <= 6 THEN lpad(cbo_2002, 6, '0') ELSE cbo_2002 END, 1, 4)
                    IN (SELECT cbo_familia FROM occupation_codes), false) AS b
    FROM jobs_raw
)
SELECT CAST(ano AS INTEGER) AS year, count(*) AS n_rows, count(*) FILTER (WHERE a) AS n_cut_a,
       count(*) FILTER (WHERE b) AS n_cut_b, count(*) FILTER (WHERE a AND b) AS n_both,
       avg(CASE WHEN id_municipio IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate_municipality,
       avg(CASE WHEN cnae_2_subclasse IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate_subclass,
       avg(CASE WHEN cbo_2002 IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate_occupation,
       greatest(avg(CASE WHEN id_municipio IS NULL THEN 1.0 ELSE 0.0 END),
                avg(CASE WHEN cnae_2_subclasse IS NULL THEN 1.0 ELSE 0.0 END),
                avg(CASE WHEN cbo_2002 IS NULL THEN 1.0 ELSE 0.0 END)) > 0.01 AS warn,
       list_sort(list_distinct(list(sigla_uf))) AS states
FROM f GROUP BY 1
