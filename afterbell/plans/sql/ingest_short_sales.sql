WITH reports AS (
    SELECT file_name, security_name, symbol_name, trade_date, quantity FROM short_sale_feed
    UNION ALL
    SELECT file_name, $field(security_name), $field(symbol_name), $field(trade_date), $field(quantity)
    FROM data_lines
    WHERE feed = 'shortselling'
),
typed AS (
    SELECT file_name, $trimmed(symbol_name) AS symbol, $month_name_date(trade_date) AS trade_date,
           $whole_number(quantity) AS quantity, $trimmed(security_name) AS security
    FROM reports
),
counted_once AS (
    SELECT file_name, symbol, trade_date, quantity, min(security) AS security
    FROM typed
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND quantity >= 0
    GROUP BY ALL
)
SELECT symbol, trade_date, min(security) AS security, try_cast(sum(quantity) AS BIGINT) AS short_qty,
       count(*) AS reports
FROM counted_once
GROUP BY ALL
