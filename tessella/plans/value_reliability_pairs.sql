-- Estimates beside their coefficients of variation.
WITH ys AS (SELECT * FROM sheet_cells WHERE regexp_full_match(sheet, '[0-9]{4}( \(CV\))?')),
lab AS (
    SELECT file, member, sheet, row_index, text AS row_label FROM ys
    WHERE col_index = 1 AND kind = 'string' AND trim(text) <> ''
      AND NOT starts_with(trim(text), 'Tabela') AND NOT starts_with(trim(text), 'Fonte')
), l AS (
    SELECT lab.file, lab.member, lab.sheet, lab.row_index, c.col_index, lab.row_label,
           CASE WHEN c.kind IN ('int', 'float') THEN c.num END AS value
    FROM lab JOIN ys c ON c.file = lab.file AND c.member IS NOT DISTINCT FROM lab.member AND c.sheet = lab.sheet
         AND c.row_index = lab.row_index AND c.col_index >= 2
    WHERE regexp_full_match(lab.sheet, '[0-9]{4}')
)
SELECT l.file, CAST(l.sheet AS INTEGER) AS year, l.row_index, l.col_index, l.row_label, l.value,
       CASE WHEN cv.kind IN ('int', 'float') THEN cv.num END AS cv
FROM l LEFT JOIN sheet_cells cv ON cv.file = l.file AND cv.member IS NOT DISTINCT FROM l.member
     AND cv.sheet = l.sheet || ' (CV)' AND cv.row_index = l.row_index AND cv.col_index = l.col_index
