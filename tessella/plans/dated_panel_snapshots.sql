-- The panel job counts as the snapshot of 2025-01-01.
WITH jobs AS (
    SELECT *, substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5) AS class_code
    FROM jobs_raw
)
SELECT DATE '2025-01-01' AS snapshot_date, CAST(ano AS INTEGER) AS year, sigla_uf AS state, id_municipio AS municipality,
       class_code, count(*) AS n_jobs
FROM jobs
WHERE class_code IN (SELECT cnae_2_subclasse FROM industry_codes WHERE relacao_cultura = 'direct')
GROUP BY ALL
