-- Concentration of trade across partners: each partner's values summed first.
WITH t AS (SELECT DISTINCT * FROM trade_flows),
p AS (
    SELECT year, economy, flow, partner, sum(value_usd_millions) AS x
    FROM t WHERE product = 'CER000' AND partner <> '0000' AND value_usd_millions IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT year, economy, flow, count(*) AS n_partners, sum(x) AS total,
       CASE WHEN sum(x) <> 0 THEN sum(x * x) / (sum(x) * sum(x)) END AS hhi
FROM p GROUP BY 1, 2, 3
