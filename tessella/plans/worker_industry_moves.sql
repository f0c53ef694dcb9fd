-- Workers by status in one year and the next, with the median change of their pay.
WITH j AS (SELECT ano, CASE WHEN length(worker_number) < 11 THEN lpad(worker_number, 11, '0') ELSE worker_number END AS worker, valor_remuneracao_media AS pay,
                  coalesce(substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5) IN (SELECT cnae_2_subclasse FROM industry_codes WHERE relacao_cultura = 'direct'), false) AS cultural
           FROM worker_jobs WHERE worker_number IS NOT NULL),
w AS (SELECT ano, worker, CASE WHEN bool_or(cultural) THEN 'cultural' ELSE 'other' END AS status, sum(pay) AS pay FROM j GROUP BY 1, 2),
pairs AS (SELECT DISTINCT a.ano FROM j a JOIN j b ON b.ano = a.ano + 1),
m AS (SELECT p.ano, f.status AS origin, t.status AS destination, CASE WHEN f.pay > 0 AND t.pay > 0 THEN 100 * (t.pay / f.pay - 1) END AS change
      FROM pairs p JOIN (SELECT DISTINCT worker FROM w) x ON true
      LEFT JOIN w f ON f.ano = p.ano AND f.worker = x.worker LEFT JOIN w t ON t.ano = p.ano + 1 AND t.worker = x.worker
      WHERE f.status IS NOT NULL OR t.status IS NOT NULL)
SELECT CAST(ano AS INTEGER) AS year, coalesce(origin, 'absent') AS origin, coalesce(destination, 'absent') AS destination, count(*) AS n_workers,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY ano, origin) AS pct_of_origin, median(change) AS median_pay_change_pct
FROM m GROUP BY ano, m.origin, m.destination
