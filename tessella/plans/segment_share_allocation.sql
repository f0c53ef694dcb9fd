-- World totals allocated to partners by published shares.
WITH t AS (SELECT DISTINCT * FROM trade_flows WHERE product = 'CER000'),
tot AS (SELECT year, economy, flow, max(value_usd_millions) AS total FROM t WHERE partner = '0000' AND value_usd_millions IS NOT NULL GROUP BY ALL),
s AS (SELECT year, economy, flow, partner, share_by_destination_pct AS share_pct FROM t WHERE partner <> '0000' AND share_by_destination_pct IS NOT NULL),
a AS (SELECT s.*, tot.total, round(tot.total * s.share_pct / 100.0, 2) AS allocated FROM s JOIN tot USING (year, economy, flow))
SELECT *, round(total - sum(allocated) OVER (PARTITION BY year, economy, flow), 2) AS unallocated FROM a
