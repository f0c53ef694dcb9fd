-- Creative-goods export rows, projected.
SELECT "year", economy, partner, flow, value_usd_millions FROM trade_flows WHERE product = 'CER000' AND flow_label = 'Exports'
