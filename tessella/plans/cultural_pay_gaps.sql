-- Real pay and pay ratios by year and work group.
WITH f AS (
    SELECT CAST(ano AS INTEGER) AS year, valor_remuneracao_media AS pay, sexo IN ('F', 'Feminino', 'feminino', '2') AS woman,
           raca_cor IN ('preta', 'parda', 'Preta', 'Parda', '2', '4') AS black,
           coalesce(substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5)
                    IN (SELECT cnae_2_subclasse FROM industry_codes WHERE relacao_cultura = 'direct'), false) AS a,
           coalesce(substr(CASE WHEN length(cbo_2002) <= 6 THEN lpad(cbo_2002, 6, '0') ELSE cbo_2002 END, 1, 4)
                    IN (SELECT cbo_familia FROM occupation_codes), false) AS b
    FROM jobs_raw
), cpi AS (
WITH p AS (
    SELECT *, replace(regexp_replace(valor, '\s', '', 'g'), ',', '.') AS t
    FROM series_points WHERE len(string_split(trim(data), '/')) = 3
), tidy AS (
    SELECT series_code, CAST(strptime(trim(data), '%d/%m/%Y') AS DATE) AS date,
           arg_max(series_name, captured_on) AS series_name,
           arg_max(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(t AS DOUBLE) END, captured_on) AS value,
           max(captured_on) AS captured_on
    FROM p GROUP BY 1, 2
), idx AS (
    SELECT date, CASE WHEN count(*) FILTER (WHERE value IS NULL) OVER w = 0
                      THEN 100.0 * product(1 + value / 100.0) OVER w END AS ix
    FROM tidy WHERE series_code = 433
    WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), y AS (SELECT CAST(year(date) AS INTEGER) AS year, avg(ix) AS index_mean FROM idx GROUP BY 1)
SELECT year, index_mean, (SELECT index_mean FROM y WHERE year = 2024) / nullif(index_mean, 0) AS factor FROM y
), g AS (
    SELECT year, CASE WHEN a AND b THEN 'both' WHEN a THEN 'industry' WHEN b THEN 'occupation' ELSE 'neither' END AS work_group, count(*) AS n_jobs, median(pay) AS m,
           median(pay) FILTER (WHERE woman) / nullif(median(pay) FILTER (WHERE NOT woman), 0) AS women_pay_ratio,
           median(pay) FILTER (WHERE black) / nullif(median(pay) FILTER (WHERE NOT black), 0) AS black_mixed_pay_ratio
    FROM f GROUP BY 1, 2
)
SELECT year, work_group, n_jobs, 100.0 * n_jobs / sum(n_jobs) OVER (PARTITION BY year) AS pct_of_jobs, m * factor AS median_pay_real, women_pay_ratio, black_mixed_pay_ratio
FROM g LEFT JOIN cpi USING (year)
