-- Employment panel: cut-A jobs per year, state, municipality and industry class.
WITH jobs AS (
    SELECT *,
           substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5) AS class_code,
           substr(CASE WHEN length(cbo_2002) <= 6 THEN lpad(cbo_2002, 6, '0') ELSE cbo_2002 END, 1, 4) AS family
    FROM jobs_raw
),
direct AS (
    SELECT DISTINCT cnae_2_subclasse AS class_code, siic_dominio AS domain
    FROM industry_codes WHERE relacao_cultura = 'direct'
),
cut_a AS (
    SELECT j.*, d.domain, j.family IN (SELECT cbo_familia FROM occupation_codes) AS is_cut_b
    FROM jobs j JOIN direct d ON j.class_code = d.class_code
),
panel AS (
    SELECT CAST(ano AS INTEGER) AS year, sigla_uf AS state, id_municipio AS municipality, class_code,
           substr(class_code, 1, 2) AS division, any_value(domain) AS domain,
           count(*) AS n_jobs,
           count(*) FILTER (WHERE is_cut_b) AS n_jobs_cut_b,
           median(valor_remuneracao_media) AS median_pay,
           median(valor_remuneracao_dezembro) AS median_pay_december,
           median(CAST(quantidade_horas_contratadas AS DOUBLE)) AS median_hours,
           median(CAST(idade AS DOUBLE)) AS median_age,
           avg(CASE WHEN sexo IS NULL THEN NULL WHEN sexo IN ('F', 'Feminino', 'feminino', '2') THEN 1.0 ELSE 0.0 END) AS share_women,
           avg(CASE WHEN raca_cor IS NULL THEN NULL WHEN raca_cor IN ('preta', 'parda', 'Preta', 'Parda', '2', '4') THEN 1.0 ELSE 0.0 END) AS share_black_mixed,
           avg(CASE WHEN tipo_vinculo IS NULL THEN NULL WHEN tipo_vinculo IN ('10', '15', '20', '25') THEN 1.0 ELSE 0.0 END) AS share_standard_contract,
           avg(CAST(indicador_trabalho_intermitente AS DOUBLE)) AS share_intermittent,
           avg(CAST(indicador_trabalho_parcial AS DOUBLE)) AS share_part_time
    FROM cut_a
    GROUP BY ALL
),
est AS (
    SELECT CAST(ano AS INTEGER) AS year, sigla_uf AS state, id_municipio AS municipality,
           substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5) AS class_code
    FROM establishments_raw
),
est_counts AS (
    SELECT year, state, municipality, class_code, count(*) AS n
    FROM est WHERE class_code IN (SELECT class_code FROM direct)
    GROUP BY ALL
)
SELECT p.year, p.state, p.municipality, p.class_code, p.division, p.domain,
       coalesce(e.n, 0) AS n_establishments, p.n_jobs, p.n_jobs_cut_b, p.median_pay, p.median_pay_december,
       p.median_hours, p.median_age, p.share_women, p.share_black_mixed, p.share_standard_contract,
       p.share_intermittent, p.share_part_time
FROM panel p
LEFT JOIN est_counts e
  ON p.year = e.year AND p.state IS NOT DISTINCT FROM e.state
 AND p.municipality IS NOT DISTINCT FROM e.municipality AND p.class_code IS NOT DISTINCT FROM e.class_code
