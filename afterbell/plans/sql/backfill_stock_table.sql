SELECT trade_date, symbol, security, $prices(), adjusted_pe, mcap, net_trdval, $averages(symbol)
FROM universe_bars LEFT JOIN newest_ratios USING (symbol)
