-- World total against the sum over partners.
WITH t AS (SELECT DISTINCT * FROM trade_flows), a AS (
    SELECT year, economy, flow, max(value_usd_millions) FILTER (WHERE partner = '0000') AS world,
           coalesce(sum(value_usd_millions) FILTER (WHERE partner <> '0000'), 0.0) AS partners_sum,
           count(*) FILTER (WHERE partner = '0000') AS has_world
    FROM t WHERE product = 'CER000' GROUP BY 1, 2, 3
)
SELECT year, economy, flow, world, partners_sum, world - partners_sum AS residual,
       100.0 * (world - partners_sum) / nullif(world, 0) AS residual_pct,
       coalesce(abs(100.0 * (world - partners_sum) / nullif(world, 0)) <= 5, false) AS passed
FROM a WHERE has_world > 0
