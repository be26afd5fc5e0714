SELECT cap_rank, symbol, mcap, symbol IN (SELECT symbol FROM stock_bars) AS has_prices,
       symbol IN (SELECT symbol FROM stored_stock_rows) AS is_stored
FROM universe
