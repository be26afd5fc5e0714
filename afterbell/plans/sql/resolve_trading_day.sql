WITH sessions AS (SELECT DISTINCT trade_date FROM measured_lines),
resolved AS (
    SELECT request_date,
           (SELECT max(trade_date) FROM sessions
            WHERE isodow(trade_date) <= 5
              AND trade_date BETWEEN request_date - 9 AND request_date) AS trading_day
    FROM (
        SELECT unnest(generate_series(min(trade_date), max(trade_date) + 14, INTERVAL 1 DAY))::DATE
                   AS request_date
        FROM sessions
    )
)
SELECT *, (request_date - trading_day)::INT AS days_back,
       strftime(trading_day, 'PR%d%m%y.zip') AS short_name,
       strftime(trading_day, 'PR%d%m%Y.zip') AS long_name
FROM resolved
