SELECT trade_date, symbol, net_trdqty,
       if(count(net_trdqty) OVER recent = 20, avg(net_trdqty) OVER recent, NULL) AS avg_qty_20,
       net_trdqty / nullif(avg_qty_20, 0) AS relative_volume
FROM stock_bars
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
