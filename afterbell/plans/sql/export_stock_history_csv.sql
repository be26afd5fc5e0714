SELECT row_number() OVER (ORDER BY mcap DESC NULLS LAST, symbol, trade_date) AS row_position,
       trade_date, symbol, security, $prices(), adjusted_pe, mcap, net_trdval
FROM stock_bars LEFT JOIN newest_caps USING (symbol) LEFT JOIN newest_ratios USING (symbol)
