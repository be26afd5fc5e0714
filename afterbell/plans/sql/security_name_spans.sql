SELECT symbol, security, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) AS bars, count(*) OVER (PARTITION BY security) AS symbols_with_name
FROM stock_bars
WHERE security IS NOT NULL
GROUP BY symbol, security
