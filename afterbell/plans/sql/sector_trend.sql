SELECT trade_date, security, close_price,
       100 * close_price / nullif(arg_min(close_price, trade_date) OVER (PARTITION BY security), 0)
           AS rebased
FROM index_bars
WHERE kind = 'sector'
