SELECT trade_date, security, $prices(), $averages(security) FROM index_bars
