-- Deflation factors from the consumer-price series.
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
