SELECT trade_date, symbol, lag(trade_date) OVER history AS prior_date,
       lag(close_price) OVER history AS prior_close, prev_cl_pr,
       prev_cl_pr / nullif(prior_close, 0) AS price_ratio, corp_ind
FROM stock_bars
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY prev_cl_pr != prior_close
