-- Product groups against the sum of their members.
WITH t AS (SELECT DISTINCT * FROM trade_flows), edges AS (
    SELECT * FROM (VALUES ('CER010', 'CER000'), ('CER020', 'CER000'), ('CER030', 'CER000'), ('CER040', 'CER000'),
                          ('CER050', 'CER000'), ('CER060', 'CER000'), ('CER070', 'CER000'),
                          ('CER021', 'CER020'), ('CER022', 'CER020'), ('CER023', 'CER020')) e(child, parent)
), c AS (
    SELECT year, economy, partner, flow, parent, sum(value_usd_millions) AS s
    FROM t JOIN edges ON t.product = edges.child GROUP BY ALL
)
SELECT p.year, p.economy, p.partner, p.flow, p.product AS parent, p.value_usd_millions AS parent_value,
       coalesce(c.s, 0.0) AS children_sum, p.value_usd_millions - coalesce(c.s, 0.0) AS gap,
       coalesce(abs(p.value_usd_millions - coalesce(c.s, 0.0)) <= 0.00001, false) AS passed
FROM t p LEFT JOIN c ON p.year = c.year AND p.economy = c.economy AND p.partner = c.partner AND p.flow = c.flow AND p.product = c.parent
WHERE p.product IN ('CER000', 'CER020')
