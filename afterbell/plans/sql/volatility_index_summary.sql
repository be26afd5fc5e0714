SELECT trade_date, security, close_price, close_price - prev_cl_pr AS point_change, pct_change,
       trade_date = (SELECT max(trade_date) FROM index_bars) AS is_today
FROM index_bars
WHERE kind = 'volatility'
