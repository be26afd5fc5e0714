SELECT symbol, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
       arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
       try_cast(sum(net_trdqty) AS BIGINT) AS net_trdqty, sum(net_trdval) AS net_trdval,
       count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM stock_bars)
GROUP BY ALL
