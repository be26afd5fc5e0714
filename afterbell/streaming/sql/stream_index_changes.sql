SELECT trade_date, security, code, close_price, pct_change, adr FROM index_bars
