SELECT trade_date, symbol, series, security, prev_cl_pr, open_price, high_price, low_price,
       close_price, net_trdval, net_trdqty, trades, hi_52_wk, lo_52_wk,
       count(*) OVER (PARTITION BY trade_date, symbol, series) AS versions
FROM measured_lines
WHERE ind_sec = 'N' AND symbol IS NOT NULL AND series IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY trade_date, symbol, series)
