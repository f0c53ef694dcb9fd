-- Average pay totals per year and overall.
SELECT CAST(ano AS INTEGER) AS year, count(*) AS n_rows, count(valor_remuneracao_media) AS n_pay,
       sum(valor_remuneracao_media) AS pay_sum, avg(valor_remuneracao_media) AS pay_mean
FROM jobs_raw GROUP BY ROLLUP (ano)
