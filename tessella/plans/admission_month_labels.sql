-- Raw admission-month values, coerced and labelled.
WITH v AS (SELECT mes_admissao AS raw_value, count(*) AS n_rows FROM jobs_raw GROUP BY ALL),
m AS (
    SELECT *, CASE WHEN regexp_full_match(trim(raw_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   THEN CAST(trunc(CAST(trim(raw_value) AS DOUBLE)) AS INTEGER) ELSE -1 END AS month
    FROM v
)
SELECT raw_value, month, month BETWEEN 1 AND 12 AS hired_in_year, n_rows FROM m
