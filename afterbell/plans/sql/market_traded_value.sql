SELECT trade_date, count(*) AS stocks, count(net_trdval) AS valued_stocks,
       sum(net_trdval) AS traded_value, try_cast(sum(net_trdqty) AS BIGINT) AS traded_qty
FROM stock_bars
GROUP BY ALL
