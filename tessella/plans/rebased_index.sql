-- Annual index means of percentage-change series rebased to 2024.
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
    SELECT series_code, date, CASE WHEN count(*) FILTER (WHERE value IS NULL) OVER w = 0
                      THEN 100.0 * product(1 + value / 100.0) OVER w END AS ix
    FROM tidy WHERE series_name NOT LIKE '%USD million%'
    WINDOW w AS (PARTITION BY series_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), y AS (SELECT series_code, CAST(year(date) AS INTEGER) AS year, avg(ix) AS index_mean FROM idx GROUP BY 1, 2)
SELECT a.series_code, a.year, a.index_mean,
       CASE WHEN b.index_mean <> 0 AND a.index_mean <> 0 THEN b.index_mean / a.index_mean END AS factor
FROM y a LEFT JOIN y b ON a.series_code = b.series_code AND b.year = 2024
