SELECT symbol, trade_date, open_price, high_price, low_price, close_price,
       ma_20, ma_50, ma_100, ma_200
FROM averaged_bars
WHERE trade_date > (SELECT max(trade_date) - INTERVAL 12 MONTH FROM stock_bars)
