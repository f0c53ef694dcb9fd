-- One row per worksheet.
SELECT file, member, sheet, min(sheet_index) AS sheet_index,
       CASE WHEN regexp_full_match(sheet, '[0-9]{4}( \(CV\))?') THEN CAST(substr(sheet, 1, 4) AS INTEGER) END AS year,
       regexp_full_match(sheet, '[0-9]{4} \(CV\)') AS is_cv, max(col_index) AS last_col,
       arg_min(text, col_index) FILTER (WHERE row_index = 1) AS title, count(*) AS n_cells
FROM sheet_cells GROUP BY file, member, sheet
