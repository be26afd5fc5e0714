SELECT trade_date, symbol, if(4 * sum_50 > sum_200, 'up', 'down') AS direction,
       close_price, ma_50, ma_200
FROM averaged_bars
WHERE 4 * sum_50 != sum_200
QUALIFY direction != lag(direction) OVER (PARTITION BY symbol ORDER BY trade_date)
