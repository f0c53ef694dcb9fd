-- Cut-A jobs per year against the published figures of that year.
WITH j AS (SELECT ano AS year, count(*) AS n FROM jobs_raw
           WHERE substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5) IN (SELECT cnae_2_subclasse FROM industry_codes WHERE relacao_cultura = 'direct') GROUP BY 1),
p AS (SELECT year, CAST(sum(published_jobs) AS BIGINT) AS published_jobs,
             coalesce(list_sort(list_distinct(list(source) FILTER (WHERE published_jobs IS NOT NULL))), []) AS sources
      FROM published_employment_benchmarks GROUP BY 1),
d AS (SELECT *, coalesce(n, 0) AS n_jobs, CASE WHEN published_jobs <> 0 THEN 100.0 * (coalesce(n, 0) - published_jobs) / published_jobs END AS deviation_pct
      FROM p LEFT JOIN j USING (year))
SELECT year, n_jobs, published_jobs, deviation_pct, coalesce(deviation_pct BETWEEN -5 AND 5, false) AS passed, sources FROM d
