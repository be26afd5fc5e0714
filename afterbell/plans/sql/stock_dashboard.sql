SELECT symbol, cap_rank, trade_date, security, close_price, mcap, adjusted_pe, position_52w,
       return_1d, return_1w, return_1m, return_6m, return_1y
FROM stock_returns_today JOIN universe USING (symbol) LEFT JOIN newest_ratios USING (symbol)
