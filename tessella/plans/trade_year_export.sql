-- The trade table unchanged.
SELECT * FROM trade_flows
