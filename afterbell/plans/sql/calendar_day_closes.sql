WITH days AS (
    SELECT symbol,
           unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM stock_bars
    GROUP BY symbol
)
SELECT days.symbol, calendar_date, max(trade_date) AS source_date,
       arg_max(close_price, trade_date) AS close_price
FROM days
LEFT JOIN (SELECT * FROM stock_bars WHERE isodow(trade_date) <= 5 AND close_price IS NOT NULL) bars
    ON bars.symbol = days.symbol AND trade_date BETWEEN calendar_date - 9 AND calendar_date
GROUP BY ALL
