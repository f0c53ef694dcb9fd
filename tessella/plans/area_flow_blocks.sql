-- Tidy rows of the indented area blocks.
WITH area AS (SELECT * FROM sheet_cells WHERE regexp_full_match(sheet, 'Cuadro [0-9]+')),
c1 AS (
    SELECT *, row_number() OVER (PARTITION BY file, member, sheet ORDER BY row_index) AS pos
    FROM area WHERE col_index = 1 AND row_index >= 10
), lab AS (
    SELECT file, member, sheet, row_index, trim(text) AS label, length(text) - length(ltrim(text)) AS ind
    FROM c1 WHERE row_index - pos = 9 AND kind = 'string'
), lev AS (
    SELECT *, CASE ind WHEN 10 THEN 'total' WHEN 15 THEN 'group' WHEN 20 THEN 'leaf' END AS level FROM lab
), kept AS (SELECT * FROM lev WHERE level IS NOT NULL),
tree AS (
    SELECT *,
        CASE WHEN level = 'leaf' THEN last(CASE WHEN level = 'group' THEN label END IGNORE NULLS) OVER w END AS parent_group,
        CASE WHEN level = 'leaf' THEN last(CASE WHEN level = 'group' THEN row_index END IGNORE NULLS) OVER w
             WHEN level = 'group' THEN last(CASE WHEN level = 'total' THEN row_index END IGNORE NULLS) OVER w END AS parent_row
    FROM kept
    WINDOW w AS (PARTITION BY file, member, sheet ORDER BY row_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), hdr AS (
    SELECT file, member, sheet, col_index AS hcol, CAST(regexp_extract(trim(text), '^([0-9]{4})([PR]?)$', 1) AS INTEGER) AS year,
           regexp_extract(trim(text), '^([0-9]{4})([PR]?)$', 2) = 'P' AS is_preliminary
    FROM area WHERE row_index = 5 AND col_index >= 2 AND regexp_full_match(trim(text), '[0-9]{4}[PR]?')
), hdr2 AS (SELECT * FROM hdr WHERE year BETWEEN 2000 AND 2035),
fl AS (SELECT * FROM (VALUES ('imports', 1), ('exports', 9)) f(flow, off)),
blocks AS (
    SELECT t.file, t.member, t.sheet, t.row_index, t.level, t.label, t.parent_group, h.year, h.is_preliminary, fl.flow,
           CASE WHEN c.kind IN ('int', 'float') THEN c.num END AS value, t.parent_row
    FROM tree t JOIN hdr2 h ON t.file = h.file AND t.member IS NOT DISTINCT FROM h.member AND t.sheet = h.sheet
    CROSS JOIN fl
    LEFT JOIN area c ON c.file = t.file AND c.member IS NOT DISTINCT FROM t.member AND c.sheet = t.sheet
        AND c.row_index = t.row_index AND c.col_index = h.hcol + fl.off
)
SELECT file, member, sheet, row_index, level, label, parent_group, year, is_preliminary, flow, value FROM blocks
