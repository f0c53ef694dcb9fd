-- Typed project records of the well-formed lines.
WITH ok AS (
    SELECT * FROM project_records
    WHERE NOT regexp_full_match(line, '\s*') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT record_id, source_file, line_no,
       json_extract_string(line, '$.PRONAC') AS pronac, json_extract_string(line, '$.nome') AS nome,
       json_extract_string(line, '$.area') AS area, json_extract_string(line, '$.segmento') AS segmento,
       json_extract_string(line, '$.UF') AS uf, json_extract_string(line, '$.municipio') AS municipio,
       CASE WHEN json_type(line, '$.valor_solicitado') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(line, '$.valor_solicitado') AS DOUBLE)
            WHEN json_type(line, '$.valor_solicitado') = 'VARCHAR'
             AND regexp_full_match(replace(regexp_replace(json_extract_string(line, '$.valor_solicitado'), '\s', '', 'g'), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(replace(regexp_replace(json_extract_string(line, '$.valor_solicitado'), '\s', '', 'g'), ',', '.') AS DOUBLE) END AS valor_solicitado,
       CASE WHEN json_type(line, '$.valor_captado') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(line, '$.valor_captado') AS DOUBLE)
            WHEN json_type(line, '$.valor_captado') = 'VARCHAR'
             AND regexp_full_match(replace(regexp_replace(json_extract_string(line, '$.valor_captado'), '\s', '', 'g'), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(replace(regexp_replace(json_extract_string(line, '$.valor_captado'), '\s', '', 'g'), ',', '.') AS DOUBLE) END AS valor_captado,
       json_extract_string(line, '$.data_inicio') AS data_inicio, json_extract_string(line, '$.situacao') AS situacao,
       CASE WHEN json_type(line, '$.incentivadores') NOT IN ('NULL') THEN CAST(json_extract(line, '$.incentivadores') AS VARCHAR) END AS incentivadores,
       CASE WHEN json_type(line, '$.proponente') NOT IN ('NULL') THEN CAST(json_extract(line, '$.proponente') AS VARCHAR) END AS proponente,
       json_extract_string(line, '$.resumo') AS resumo
FROM ok
