SELECT bar.trade_date, symbol, max(past.high_price) AS high_52w, min(past.low_price) AS low_52w,
       bar.hi_52_wk, bar.lo_52_wk,
       coalesce(bool_and(bar.high_price > past.high_price)
                    FILTER (past.trade_date < bar.trade_date), false) AS is_new_high,
       coalesce(bool_and(bar.low_price < past.low_price)
                    FILTER (past.trade_date < bar.trade_date), false) AS is_new_low
FROM stock_bars bar JOIN stock_bars past USING (symbol)
WHERE past.trade_date BETWEEN bar.trade_date - 364 AND bar.trade_date
GROUP BY ALL
