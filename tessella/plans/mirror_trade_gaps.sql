-- Exports reported by one economy beside the imports its partner reports.
WITH t AS (SELECT DISTINCT * FROM trade_flows WHERE economy <> '0000' AND partner <> '0000'),
e AS (SELECT year, economy AS exporter, partner AS importer, product, sum(value_usd_millions) AS exports, 1 AS e FROM t WHERE flow = '02' GROUP BY ALL),
i AS (SELECT year, partner AS exporter, economy AS importer, product, sum(value_usd_millions) AS imports, 1 AS i FROM t WHERE flow = '01' GROUP BY ALL)
SELECT year, exporter, importer, product, exports, imports, imports - exports AS gap,
       CASE WHEN i IS NULL THEN 'exporter' WHEN e IS NULL THEN 'importer' ELSE 'both' END AS reported_by
FROM e FULL JOIN i USING (year, exporter, importer, product)
