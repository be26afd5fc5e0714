SELECT trade_date, symbol, close_price, hi_52_wk, lo_52_wk, position_52w FROM stock_bars
