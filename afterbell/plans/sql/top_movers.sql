SELECT trade_date, if(pct_change > 0, 'gainer', 'loser') AS direction,
       row_number() OVER (
           PARTITION BY trade_date, direction ORDER BY abs(pct_change) DESC, symbol)::INT AS move_rank,
       symbol, security, close_price, pct_change
FROM stock_bars
WHERE pct_change != 0
QUALIFY move_rank <= 10
