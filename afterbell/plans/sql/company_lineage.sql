WITH RECURSIVE names AS (
    SELECT symbol, security, max(trade_date) AS last_date FROM stock_bars GROUP BY ALL
),
relatives(symbol, other) AS (
    SELECT symbol, symbol FROM names
    UNION
    SELECT relatives.symbol, far.symbol
    FROM relatives JOIN names near ON near.symbol = other JOIN names far USING (security)
)
SELECT relatives.symbol, min(other) AS company, count(DISTINCT other) AS company_symbols,
       first(other ORDER BY last_date DESC, other) AS current_symbol
FROM relatives JOIN names ON names.symbol = other
GROUP BY ALL
