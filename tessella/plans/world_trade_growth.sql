-- Growth of trade with the world.
WITH t AS (SELECT DISTINCT * FROM trade_flows), w AS (SELECT economy, flow, year, value_usd_millions AS value FROM t WHERE product = 'CER000' AND partner = '0000')
SELECT a.economy, a.flow, a.year, a.value,
       CASE WHEN b.value <> 0 AND a.value IS NOT NULL THEN round(100.0 * (a.value / b.value - 1), 2) END AS growth_pct
FROM w a LEFT JOIN w b ON a.economy = b.economy AND a.flow = b.flow AND b.year = a.year - 1
