SELECT security, trade_date, close_price, pct_change AS return_today,
       $index_return(7 DAY) AS return_1w,
       $index_return(1 MONTH) AS return_1m,
       $index_return(12 MONTH) AS return_1y
FROM index_bars_today today
WHERE kind = 'sector'
