-- Jobs with an unknown state per year.
SELECT CAST(ano AS INTEGER) AS year, count(*) AS n_rows, count(*) FILTER (WHERE sigla_uf = 'IGNORADO') AS n_dropped,
       100.0 * count(*) FILTER (WHERE sigla_uf = 'IGNORADO') / count(*) AS pct_dropped,
       100.0 * count(*) FILTER (WHERE sigla_uf = 'IGNORADO') / count(*) > 2 AS needs_adjusted_series
FROM jobs_raw GROUP BY 1
