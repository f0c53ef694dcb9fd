-- Value cells of labelled rows in long form.
WITH ys AS (SELECT * FROM sheet_cells WHERE regexp_full_match(sheet, '[0-9]{4}( \(CV\))?')),
lab AS (
    SELECT file, member, sheet, row_index, text AS row_label FROM ys
    WHERE col_index = 1 AND kind = 'string' AND trim(text) <> ''
      AND NOT starts_with(trim(text), 'Tabela') AND NOT starts_with(trim(text), 'Fonte')
)
SELECT lab.file, lab.sheet, lab.row_index, c.col_index, lab.row_label,
       CASE WHEN c.kind IN ('int', 'float') THEN c.num END AS value, c.text AS value_str
FROM lab JOIN ys c ON c.file = lab.file AND c.member IS NOT DISTINCT FROM lab.member AND c.sheet = lab.sheet
     AND c.row_index = lab.row_index AND c.col_index >= 2
