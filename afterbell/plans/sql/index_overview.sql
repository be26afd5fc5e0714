SELECT security, trade_date, kind, close_price, close_price - prev_cl_pr AS point_change, pct_change
FROM index_bars_today
