-- Top-level key profile of the well-formed records.
WITH ok AS (
    SELECT * FROM project_records
    WHERE NOT regexp_full_match(line, '\s*') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), k AS (SELECT line, unnest(json_keys(line)) AS field FROM ok),
t AS (SELECT field, json_type(line, '$."' || field || '"') AS ty FROM k)
SELECT field, count(*) AS n_present, count(*) FILTER (WHERE ty = 'NULL') AS n_null,
       count(*) FILTER (WHERE ty = 'VARCHAR') AS n_text,
       count(*) FILTER (WHERE ty IN ('DOUBLE', 'UBIGINT', 'BIGINT')) AS n_number,
       count(*) FILTER (WHERE ty IN ('OBJECT', 'ARRAY')) AS n_nested
FROM t GROUP BY field
