SELECT symbol, trade_date, security, close_price, adjusted_pe, mcap,
       (max(trade_date) OVER () - trade_date)::INT AS days_stale
FROM stock_bars LEFT JOIN newest_caps USING (symbol) LEFT JOIN newest_ratios USING (symbol)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
