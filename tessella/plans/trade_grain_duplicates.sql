-- Keys repeated at the trade grain.
SELECT year, economy, partner, flow, product, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_flows d WHERE d.year = g.year AND d.economy = g.economy
             AND d.partner = g.partner AND d.flow = g.flow AND d.product = g.product)) = 1 AS identical
FROM trade_flows g GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
