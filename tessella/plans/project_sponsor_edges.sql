-- Sponsor-to-project edges.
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
