-- Jobs, establishments, occupation jobs and goods trade by spine domain and year.
WITH totals AS (
WITH spine AS (SELECT DISTINCT spine_domain AS member FROM crosswalk_codes WHERE source_schema = 'spine' AND spine_domain IS NOT NULL),
k AS (
    SELECT *, CASE WHEN spine_domain IS NULL THEN 'none' WHEN starts_with(spine_domain, 'Multiple') THEN 'inseparable'
                   WHEN contains(spine_domain, ';') OR contains(spine_domain, '/') THEN 'bundle' ELSE 'single' END AS domain_kind
    FROM crosswalk_codes
), m AS (
    SELECT k.*, u.member_no, u.member FROM k, LATERAL (
        SELECT CAST(generate_subscripts(parts, 1) AS INTEGER) AS member_no, trim(unnest(parts)) AS member
        FROM (SELECT CASE WHEN k.domain_kind = 'bundle' THEN regexp_split_to_array(k.spine_domain, '[;/]')
                          WHEN k.domain_kind = 'single' THEN [k.spine_domain] ELSE [NULL] END AS parts)
    ) u
), mm AS (
    SELECT m.*, CASE WHEN m.member IS NULL THEN NULL ELSE m.member IN (SELECT member FROM spine) END AS on_spine FROM m
), tags AS (
    SELECT source_code AS product, member AS domain, mapping_confidence FROM mm
    WHERE source_schema = 'trade_goods' AND domain_kind = 'single' AND mapping_confidence IN ('exact', 'good')
), t AS (SELECT DISTINCT * FROM trade_flows)
SELECT year, economy, flow, domain, sum(value_usd_millions) AS total, count(DISTINCT t.product) AS n_products,
       CASE WHEN bool_or(mapping_confidence = 'good') THEN 'good' ELSE 'exact' END AS min_confidence
FROM t JOIN tags ON t.product = tags.product WHERE partner = '0000' GROUP BY 1, 2, 3, 4
), dom AS (SELECT cnae_2_subclasse AS class, min(siic_dominio) AS domain FROM industry_codes WHERE relacao_cultura = 'direct' GROUP BY 1),
parts AS (
    SELECT domain, ano AS year, 'jobs' AS measure, count(*) AS value, 'exact' AS min_confidence
    FROM jobs_raw JOIN dom ON class = substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5) GROUP BY 1, 2
    UNION ALL SELECT domain, ano, 'establishments', count(*), 'exact'
    FROM establishments_raw JOIN dom ON class = substr(CASE WHEN length(cnae_2_subclasse) <= 7 THEN lpad(cnae_2_subclasse, 7, '0') ELSE cnae_2_subclasse END, 1, 5) GROUP BY 1, 2
    UNION ALL SELECT cbo_dominio, ano, 'occupation_jobs', count(*), 'exact'
    FROM jobs_raw JOIN occupation_codes ON cbo_familia = substr(CASE WHEN length(cbo_2002) <= 6 THEN lpad(cbo_2002, 6, '0') ELSE cbo_2002 END, 1, 4) GROUP BY 1, 2
    UNION ALL SELECT domain, year, CASE flow WHEN '01' THEN 'imports' ELSE 'exports' END, coalesce(sum(total), 0),
                     CASE WHEN bool_or(min_confidence = 'good' AND total IS NOT NULL) THEN 'good' ELSE 'exact' END
    FROM totals WHERE flow IN ('01', '02') GROUP BY 1, 2, 3
)
SELECT domain, CAST(year AS BIGINT) AS year, measure, CAST(value AS DOUBLE) AS value, min_confidence FROM parts
WHERE domain IN (SELECT spine_domain FROM crosswalk_codes WHERE source_schema = 'spine')
