SELECT trade_date, symbol, close_price, mcap_date, mcap, pe_date, adjusted_pe
FROM stock_bars
JOIN snapshots_in_force USING (trade_date)
LEFT JOIN (SELECT symbol, snapshot_date AS mcap_date, mcap FROM caps) USING (symbol, mcap_date)
LEFT JOIN (SELECT symbol, snapshot_date AS pe_date, adjusted_pe FROM ratios) USING (symbol, pe_date)
