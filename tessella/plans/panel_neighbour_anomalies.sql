-- Cut-A jobs per state and year against the neighbouring present years.
WITH s AS (
    SELECT sigla_uf AS state, CAST(ano AS INTEGER) AS year, count(*) AS jobs
    FROM jobs_raw
    WHERE substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5)
          IN (SELECT cnae_2_subclasse FROM industry_codes WHERE relacao_cultura = 'direct')
    GROUP BY ALL
), n AS (
    SELECT *, lag(jobs) OVER (PARTITION BY state ORDER BY year) AS prev_jobs,
           lead(jobs) OVER (PARTITION BY state ORDER BY year) AS next_jobs
    FROM s
)
SELECT state, year, jobs, prev_jobs, next_jobs,
       CASE WHEN prev_jobs IS NOT NULL AND next_jobs IS NOT NULL THEN jobs < 0.5 * (prev_jobs + next_jobs) / 2.0
            WHEN prev_jobs IS NULL AND next_jobs IS NOT NULL THEN jobs < 0.9 * next_jobs
            ELSE false END AS flagged
FROM n
