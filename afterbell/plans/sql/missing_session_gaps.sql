SELECT symbol, min(session_date) AS gap_start, max(session_date) AS gap_end,
       count(*) AS missed_sessions
FROM (
    SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS since
    FROM stock_bars
)
JOIN (SELECT DISTINCT trade_date AS session_date FROM stock_bars)
    ON session_date > since AND session_date < trade_date
GROUP BY symbol, trade_date
