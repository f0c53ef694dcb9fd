-- Tidy monthly series: latest capture per month, decimal-comma values.
WITH p AS (
    SELECT *, replace(regexp_replace(valor, '\s', '', 'g'), ',', '.') AS t
    FROM series_points WHERE len(string_split(trim(data), '/')) = 3
), tidy AS (
    SELECT series_code, CAST(strptime(trim(data), '%d/%m/%Y') AS DATE) AS date,
           arg_max(series_name, captured_on) AS series_name,
           arg_max(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(t AS DOUBLE) END, captured_on) AS value,
           max(captured_on) AS captured_on
    FROM p GROUP BY 1, 2
)
SELECT series_code, series_name,
       CASE WHEN series_name LIKE '%USD million%' THEN 'usd_million' ELSE 'pct_change' END AS unit,
       date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, value, captured_on
FROM tidy
