-- Sum of the group categories against the published all-goods world total.
WITH t AS (SELECT DISTINCT * FROM trade_flows WHERE partner = '0000'),
e AS (SELECT year, economy, flow, max(value_usd_millions) AS expected FROM t WHERE product = 'CER000' AND value_usd_millions IS NOT NULL GROUP BY ALL),
c AS (SELECT year, economy, flow, sum(value_usd_millions) AS computed FROM t
      WHERE product IN ('CER010', 'CER020', 'CER030', 'CER040', 'CER050', 'CER060', 'CER070') GROUP BY ALL)
SELECT e.year, e.economy, e.flow, e.expected, c.computed, c.computed - e.expected AS difference,
       coalesce(abs(c.computed - e.expected) <= abs(e.expected) * 0.05, false) AS passed
FROM e LEFT JOIN c USING (year, economy, flow)
