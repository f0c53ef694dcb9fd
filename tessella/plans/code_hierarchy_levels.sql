-- Raw codes with their padded form and ancestor levels.
WITH c AS (
    SELECT 'industry' AS system, cnae_2_subclasse AS raw_code FROM jobs_raw WHERE cnae_2_subclasse IS NOT NULL
    UNION ALL
    SELECT 'occupation', cbo_2002 FROM jobs_raw WHERE cbo_2002 IS NOT NULL
), n AS (SELECT system, raw_code, count(*) AS n_rows FROM c GROUP BY ALL),
p AS (
    SELECT *, CASE WHEN system = 'industry'
                   THEN CASE WHEN length(raw_code) <= 7 THEN lpad(raw_code, 7, '0') ELSE raw_code END
                   ELSE CASE WHEN length(raw_code) <= 6 THEN lpad(raw_code, 6, '0') ELSE raw_code END END AS padded
    FROM n
)
SELECT system, raw_code, padded,
       CASE WHEN system = 'industry' THEN substr(padded, 1, 5) ELSE substr(padded, 1, 4) END AS level1,
       substr(padded, 1, 2) AS level2,
       CASE WHEN system = 'occupation' THEN substr(padded, 1, 1) END AS level3, n_rows
FROM p
