-- Exports minus imports per cell.
WITH t AS (SELECT DISTINCT * FROM trade_flows)
SELECT year, economy, partner, product,
       max(value_usd_millions) FILTER (WHERE flow = '02') AS exports,
       max(value_usd_millions) FILTER (WHERE flow = '01') AS imports,
       max(value_usd_millions) FILTER (WHERE flow = '02') - max(value_usd_millions) FILTER (WHERE flow = '01') AS balance
FROM t GROUP BY 1, 2, 3, 4
