-- Exact medians per year and state over all jobs.
SELECT CAST(ano AS INTEGER) AS year, sigla_uf AS state,
       median(valor_remuneracao_media) AS median_pay, median(valor_remuneracao_dezembro) AS median_pay_december,
       median(CAST(quantidade_horas_contratadas AS DOUBLE)) AS median_hours, median(CAST(idade AS DOUBLE)) AS median_age
FROM jobs_raw GROUP BY 1, 2
