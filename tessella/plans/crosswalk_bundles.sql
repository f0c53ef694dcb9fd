-- Crosswalk mappings exploded into members.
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
)
SELECT source_schema, source_code, member_no, domain_kind, member, on_spine, mapping_confidence FROM mm
