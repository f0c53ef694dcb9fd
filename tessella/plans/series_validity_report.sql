-- Unreadable, revised and changed points per series.
WITH p AS (
    SELECT *, CASE WHEN regexp_full_match(replace(regexp_replace(valor, '\s', '', 'g'), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   THEN CAST(replace(regexp_replace(valor, '\s', '', 'g'), ',', '.') AS DOUBLE) END AS v
    FROM series_points
), d AS (
    SELECT series_code, data, count(DISTINCT captured_on) AS caps, count(DISTINCT coalesce(CAST(v AS VARCHAR), '<null>')) AS vals
    FROM p GROUP BY 1, 2
)
SELECT series_code, count(*) AS n_points, count(*) FILTER (WHERE len(string_split(trim(data), '/')) <> 3) AS n_bad_date,
       count(*) FILTER (WHERE v IS NULL) AS n_null_value,
       (SELECT count(*) FROM d WHERE d.series_code = p.series_code AND caps > 1) AS n_revised,
       (SELECT count(*) FROM d WHERE d.series_code = p.series_code AND caps > 1 AND vals > 1) AS n_changed
FROM p GROUP BY series_code
