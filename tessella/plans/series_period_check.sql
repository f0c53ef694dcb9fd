-- Month coverage of each series and its gaps.
WITH p AS (
    SELECT *, replace(regexp_replace(valor, '\s', '', 'g'), ',', '.') AS t
    FROM series_points WHERE len(string_split(trim(data), '/')) = 3
), tidy AS (
    SELECT series_code, CAST(strptime(trim(data), '%d/%m/%Y') AS DATE) AS date,
           arg_max(series_name, captured_on) AS series_name,
           arg_max(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(t AS DOUBLE) END, captured_on) AS value,
           max(captured_on) AS captured_on
    FROM p GROUP BY 1, 2
), m AS (SELECT DISTINCT series_code, CAST(date_trunc('month', date) AS DATE) AS m FROM tidy),
s AS (SELECT series_code, min(m) AS first_date, max(m) AS last_date, count(*) AS observed FROM m GROUP BY 1),
g AS (
    SELECT s.series_code, CAST(unnest(generate_series(s.first_date, s.last_date, INTERVAL 1 MONTH)) AS DATE) AS m
    FROM s
), miss AS (
    SELECT g.series_code, list_sort(list(g.m) FILTER (WHERE m.m IS NULL)) AS missing, count(*) AS expected
    FROM g LEFT JOIN m ON g.series_code = m.series_code AND g.m = m.m GROUP BY 1
)
SELECT s.series_code, s.first_date, s.last_date, miss.expected, s.observed, coalesce(miss.missing, []) AS missing,
       coalesce(len(miss.missing), 0) = 0 AS passed
FROM s JOIN miss USING (series_code)
