-- Per-series rows, year span and latest value.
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
SELECT series_code, count(*) AS n_rows, CAST(min(year(date)) AS INTEGER) AS first_year,
       CAST(max(year(date)) AS INTEGER) AS last_year, max(date) AS last_date,
       (SELECT t2.value FROM tidy t2 WHERE t2.series_code = tidy.series_code ORDER BY t2.date DESC LIMIT 1) AS last_value
FROM tidy GROUP BY series_code
