-- World totals over product slices.
WITH t AS (SELECT DISTINCT * FROM trade_flows), s AS (
    SELECT * FROM (VALUES ('screen', 'CER021'), ('screen', 'CER022'), ('screen', 'CER023'), ('screen', 'CER040'),
                          ('visual', 'CER030'), ('visual', 'CER070'),
                          ('print_and_screen', 'CER060'), ('print_and_screen', 'CER021'), ('print_and_screen', 'CER022')) x(slice, product)
)
SELECT s.slice, year, economy, flow, sum(value_usd_millions) AS total, count(*) AS n_members
FROM t JOIN s ON t.product = s.product WHERE partner = '0000' GROUP BY 1, 2, 3, 4
