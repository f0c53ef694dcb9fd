-- All creative goods minus audiovisuals, as derived rows.
WITH t AS (SELECT DISTINCT * FROM trade_flows), cells AS (SELECT DISTINCT year, economy, partner FROM t), f AS (SELECT * FROM (VALUES ('01'), ('02')) v(flow)),
v AS (
    SELECT year, economy, partner, flow, max(value_usd_millions) FILTER (WHERE product = 'CER000') AS total,
           max(value_usd_millions) FILTER (WHERE product = 'CER020') AS av
    FROM t GROUP BY ALL
)
SELECT c.year, c.economy, c.partner, f.flow, 'CER000X' AS product, round(v.total - v.av, 3) AS value, true AS is_derived
FROM cells c CROSS JOIN f LEFT JOIN v ON c.year = v.year AND c.economy = v.economy AND c.partner = v.partner AND f.flow = v.flow
