-- Five largest export partners per economy and year.
WITH t AS (SELECT DISTINCT * FROM trade_flows), r AS (
    SELECT year, economy, partner, value_usd_millions AS value,
           row_number() OVER (PARTITION BY year, economy ORDER BY value_usd_millions DESC, partner) AS rank
    FROM t WHERE product = 'CER000' AND flow = '02' AND partner <> '0000' AND value_usd_millions IS NOT NULL
)
SELECT year, economy, CAST(rank AS INTEGER) AS rank, partner, value FROM r WHERE rank <= 5
