-- Workers by the number of jobs they hold in a year.
WITH w AS (SELECT ano, CASE WHEN length(worker_number) < 11 THEN lpad(worker_number, 11, '0') ELSE worker_number END AS worker, count(*) AS held
           FROM worker_jobs WHERE worker_number IS NOT NULL GROUP BY 1, 2)
SELECT CAST(ano AS INTEGER) AS year, held AS jobs_held, count(*) AS n_workers, 100.0 * count(*) / (SELECT count(*) FROM w a WHERE a.ano = w.ano) AS pct_workers,
       100.0 * (SELECT count(*) FROM w a WHERE a.ano = w.ano AND a.held >= w.held) / (SELECT count(*) FROM w a WHERE a.ano = w.ano) AS pct_at_least
FROM w GROUP BY 1, 2, w.ano, w.held
