-- Year-on-year growth of annual totals of the US-dollar series.
WITH p AS (
    SELECT *, replace(regexp_replace(valor, '\s', '', 'g'), ',', '.') AS t
    FROM series_points WHERE len(string_split(trim(data), '/')) = 3
), tidy AS (
    SELECT series_code, CAST(strptime(trim(data), '%d/%m/%Y') AS DATE) AS date,
           arg_max(series_name, captured_on) AS series_name,
           arg_max(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(t AS DOUBLE) END, captured_on) AS value,
           max(captured_on) AS captured_on
    FROM p GROUP BY 1, 2
), tot AS (
    SELECT series_code, CAST(year(date) AS INTEGER) AS year, sum(value) AS total
    FROM tidy WHERE series_name LIKE '%USD million%' GROUP BY 1, 2
)
SELECT a.series_code, a.year, a.total,
       CASE WHEN b.total IS NOT NULL AND b.total <> 0 AND a.total IS NOT NULL
            THEN round(100.0 * (a.total / b.total - 1), 2) END AS growth_pct
FROM tot a LEFT JOIN tot b ON a.series_code = b.series_code AND b.year = a.year - 1
