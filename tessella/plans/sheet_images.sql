-- Positional text image of every sheet row, banners removed.
WITH w AS (SELECT file, member, sheet, max(col_index) AS width FROM sheet_cells GROUP BY ALL),
r AS (
    SELECT file, member, sheet, row_index, arg_min(kind, col_index) AS k, arg_min(text, col_index) AS t
    FROM sheet_cells GROUP BY ALL
), keep AS (
    SELECT * FROM r WHERE NOT (k = 'string' AND (starts_with(ltrim(t), 'Fonte') OR starts_with(ltrim(t), 'Fuente')
                                               OR starts_with(ltrim(t), 'Nota') OR starts_with(ltrim(t), 'Sumário')))
), g AS (
    SELECT keep.file, keep.member, keep.sheet, keep.row_index, i.i
    FROM keep JOIN w ON keep.file = w.file AND keep.member IS NOT DISTINCT FROM w.member AND keep.sheet = w.sheet,
         LATERAL (SELECT unnest(range(1, w.width + 1)) AS i) i
)
SELECT g.file, g.member, g.sheet, g.row_index, list(c.text ORDER BY g.i) AS cells
FROM g LEFT JOIN sheet_cells c ON c.file = g.file AND c.member IS NOT DISTINCT FROM g.member AND c.sheet = g.sheet
     AND c.row_index = g.row_index AND c.col_index = g.i
GROUP BY ALL
