-- Side-by-side ranked lists stacked.
WITH r AS (
    SELECT *, CAST(ceil(col_index / 2) AS INTEGER) AS list_no FROM sheet_cells
    WHERE regexp_full_match(sheet, 'Tab [0-9]{4}') AND row_index BETWEEN 5 AND 24 AND col_index BETWEEN 1 AND 8
), p AS (
    SELECT file, member, sheet, list_no, row_index,
           max(text) FILTER (WHERE col_index % 2 = 1 AND kind = 'string') AS name,
           max(num) FILTER (WHERE col_index % 2 = 0 AND kind IN ('int', 'float')) AS share,
           bool_or(col_index % 2 = 0 AND kind IN ('int', 'float')) AS has_share
    FROM r GROUP BY ALL
)
SELECT file, sheet, list_no, CAST(row_number() OVER (PARTITION BY file, member, sheet, list_no ORDER BY row_index) AS INTEGER) AS rank,
       row_index, name, share
FROM p WHERE name IS NOT NULL AND has_share
