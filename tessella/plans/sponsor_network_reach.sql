-- Sponsors with their projects, partners and most frequent partner.
WITH all_edges AS (
WITH ok AS (
    SELECT * FROM project_records
    WHERE NOT regexp_full_match(line, '\s*') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
      AND json_type(line, '$.incentivadores') = 'ARRAY'
), e AS (
    SELECT record_id, json_extract_string(line, '$.PRONAC') AS pronac,
           unnest(range(CAST(json_array_length(line, '$.incentivadores') AS BIGINT))) AS i, line
    FROM ok
), s AS (SELECT record_id, pronac, i, json_extract(line, '$.incentivadores[' || i || ']') AS sp FROM e)
SELECT record_id, CAST(i + 1 AS INTEGER) AS position, pronac, json_extract_string(sp, '$.nome') AS sponsor_name,
       json_extract_string(sp, '$.tipo') AS sponsor_type,
       CASE WHEN json_type(sp, '$.valor') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(sp, '$.valor') AS DOUBLE) END AS amount
FROM s
), edge AS (SELECT * FROM all_edges WHERE sponsor_name IS NOT NULL AND pronac IS NOT NULL AND record_id IN (SELECT min(record_id) FROM project_records GROUP BY line)),
link AS (SELECT DISTINCT sponsor_name, pronac FROM edge),
pair AS (SELECT a.sponsor_name, b.sponsor_name AS partner, count(*) AS shared FROM link a JOIN link b ON a.pronac = b.pronac AND a.sponsor_name <> b.sponsor_name GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY sponsor_name ORDER BY shared DESC, partner) AS place, count(*) OVER (PARTITION BY sponsor_name) AS n FROM pair)
SELECT e.sponsor_name, count(DISTINCT pronac) AS n_projects, coalesce(sum(amount), 0) AS amount, coalesce(any_value(t.n), 0) AS n_partners,
       any_value(t.partner) AS top_partner, coalesce(any_value(t.shared), 0) AS shared_projects
FROM edge e LEFT JOIN top t ON t.sponsor_name = e.sponsor_name AND t.place = 1 GROUP BY 1
