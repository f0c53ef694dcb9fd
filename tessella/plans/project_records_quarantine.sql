-- Malformed non-blank lines.
SELECT record_id, source_file, line_no, line FROM project_records
WHERE NOT regexp_full_match(line, '\s*') AND NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
