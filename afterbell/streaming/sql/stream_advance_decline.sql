SELECT trade_date, $move_counts() FROM stock_bars GROUP BY ALL
