-- Smallest product share per economy, year and flow.
WITH t AS (SELECT DISTINCT * FROM trade_flows), s AS (
    SELECT year, economy, flow, product,
           100.0 * value_usd_millions / nullif(sum(value_usd_millions) OVER (PARTITION BY year, economy, flow), 0) AS share_pct
    FROM t WHERE partner = '0000' AND value_usd_millions IS NOT NULL
      AND product IN ('CER010', 'CER020', 'CER030', 'CER040', 'CER050', 'CER060', 'CER070')
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year, economy, flow ORDER BY share_pct IS NULL, share_pct, product) AS rn FROM s
)
SELECT year, economy, flow, product, share_pct, CASE WHEN rn = 1 AND share_pct IS NOT NULL THEN 'smallest share' END AS note FROM r
