WITH actions AS (
    SELECT *, if(corp_ind IS NOT NULL AND prev_cl_pr > 0, prev_cl_pr, NULL) / (
               SELECT arg_max(close_price, trade_date) FROM stock_bars past
               WHERE past.symbol = bar.symbol AND past.trade_date < bar.trade_date AND past.close_price > 0
           ) AS action_ratio
    FROM stock_bars bar
),
factors AS (
    SELECT *, coalesce(product(action_ratio) OVER (
               PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ), 1) AS adj_factor
    FROM actions
),
averaged AS (
    SELECT trade_date, symbol, $averages(symbol)
    FROM (SELECT trade_date, symbol, close_price * adj_factor AS close_price FROM factors)
)
SELECT trade_date, symbol, close_price, action_ratio, adj_factor,
       open_price * adj_factor AS adj_open, high_price * adj_factor AS adj_high,
       low_price * adj_factor AS adj_low, close_price * adj_factor AS adj_close,
       ma_20 AS adj_ma_20, ma_50 AS adj_ma_50, ma_100 AS adj_ma_100, ma_200 AS adj_ma_200
FROM factors JOIN averaged USING (trade_date, symbol)
