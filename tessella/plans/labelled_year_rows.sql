-- Labelled rows of yearly sheets at one width per workbook.
WITH ys AS (SELECT * FROM sheet_cells WHERE regexp_full_match(sheet, '[0-9]{4}( \(CV\))?')),
lab AS (
    SELECT file, member, sheet, row_index, text AS row_label FROM ys
    WHERE col_index = 1 AND kind = 'string' AND trim(text) <> ''
      AND NOT starts_with(trim(text), 'Tabela') AND NOT starts_with(trim(text), 'Fonte')
), w AS (SELECT file, member, max(col_index) AS width FROM ys GROUP BY ALL),
g AS (
    SELECT lab.*, i.i FROM lab JOIN w ON lab.file = w.file AND lab.member IS NOT DISTINCT FROM w.member,
         LATERAL (SELECT unnest(range(2, w.width + 1)) AS i) i
), v AS (
    SELECT g.file, g.member, g.sheet, g.row_index, g.row_label, list(c.text ORDER BY g.i) AS vals
    FROM g LEFT JOIN ys c ON c.file = g.file AND c.member IS NOT DISTINCT FROM g.member AND c.sheet = g.sheet
         AND c.row_index = g.row_index AND c.col_index = g.i
    GROUP BY ALL
)
SELECT lab.file, lab.sheet, CAST(substr(lab.sheet, 1, 4) AS INTEGER) AS year, lab.sheet LIKE '% (CV)' AS is_cv,
       lab.row_index, lab.row_label, coalesce(v.vals, []) AS "values"
FROM lab LEFT JOIN v ON lab.file = v.file AND lab.member IS NOT DISTINCT FROM v.member AND lab.sheet = v.sheet AND lab.row_index = v.row_index
