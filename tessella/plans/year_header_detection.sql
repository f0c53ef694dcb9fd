-- Year header row, years and columns of each sheet.
WITH yc AS (
    SELECT * FROM sheet_cells WHERE kind IN ('int', 'float') AND col_index >= 2 AND num BETWEEN 2000 AND 2035
), found AS (
    SELECT file, member, sheet, min(row_index) AS r FROM (
        SELECT file, member, sheet, row_index FROM yc WHERE row_index <= 11 GROUP BY ALL HAVING count(*) >= 3
    ) GROUP BY ALL
), sheets AS (SELECT DISTINCT file, member, sheet FROM sheet_cells),
h AS (
    SELECT s.file, s.member, s.sheet, CAST(coalesce(f.r, 4) AS INTEGER) AS header_row, f.r IS NOT NULL AS detected
    FROM sheets s LEFT JOIN found f ON s.file = f.file AND s.member IS NOT DISTINCT FROM f.member AND s.sheet = f.sheet
)
SELECT h.file, h.member, h.sheet, h.header_row, h.detected,
       coalesce((SELECT list(CAST(num AS INTEGER) ORDER BY col_index) FROM yc WHERE yc.file = h.file
                 AND yc.member IS NOT DISTINCT FROM h.member AND yc.sheet = h.sheet AND yc.row_index = h.header_row), []) AS years,
       coalesce((SELECT list(col_index ORDER BY col_index) FROM yc WHERE yc.file = h.file
                 AND yc.member IS NOT DISTINCT FROM h.member AND yc.sheet = h.sheet AND yc.row_index = h.header_row), []) AS columns,
       (SELECT max(text) FROM sheet_cells c WHERE c.file = h.file AND c.member IS NOT DISTINCT FROM h.member
            AND c.sheet = h.sheet AND c.row_index = h.header_row - 1 AND c.col_index = 2) AS caption
FROM h
