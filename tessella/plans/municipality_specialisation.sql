-- Weight of each cultural domain in a municipality's jobs against its weight in the country.
WITH j AS (SELECT CAST(ano AS INTEGER) AS year, id_municipio AS municipality,
                  substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5) AS class_code
           FROM jobs_raw WHERE sigla_uf <> 'IGNORADO' AND id_municipio IS NOT NULL),
a AS (SELECT year, municipality, siic_dominio AS domain, count(*) AS n_jobs
      FROM j JOIN (SELECT DISTINCT cnae_2_subclasse, siic_dominio FROM industry_codes WHERE relacao_cultura = 'direct') ON class_code = cnae_2_subclasse GROUP BY ALL),
m AS (SELECT year, municipality, count(*) AS n_jobs_all FROM j GROUP BY ALL),
y AS (SELECT year, count(*) AS n FROM j GROUP BY ALL)
SELECT year, municipality, domain, n_jobs, n_jobs_all, 100.0 * n_jobs / sum(n_jobs) OVER d AS pct_of_domain,
       (n_jobs / n_jobs_all) / (sum(n_jobs) OVER d / n) AS quotient
FROM a JOIN m USING (year, municipality) JOIN y USING (year) WINDOW d AS (PARTITION BY year, domain)
