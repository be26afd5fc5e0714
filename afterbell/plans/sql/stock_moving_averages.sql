SELECT trade_date, symbol, close_price, $averages(symbol) FROM stock_bars
