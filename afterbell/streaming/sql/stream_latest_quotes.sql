SELECT symbol, trade_date, row_id, security, close_price, pct_change,
       count(*) OVER (PARTITION BY symbol) AS rows_seen
FROM equity_lines
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, row_id DESC) = 1
