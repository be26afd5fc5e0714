WITH stocks AS (
    SELECT * FROM stored_stock_rows ANTI JOIN incoming_bars USING (symbol, trade_date)
    UNION ALL BY NAME SELECT * FROM incoming_bars
),
indices AS (
    SELECT * FROM stored_index_rows ANTI JOIN index_bars USING (security, trade_date)
    UNION ALL BY NAME SELECT * FROM index_bars
),
delivered AS (
    SELECT trade_date, code, avg(pct_change) AS pct_change
    FROM (
        SELECT * FROM index_lines
        WHERE pct_change IS NOT NULL
        QUALIFY max(row_id) OVER (PARTITION BY file_name, received_at)
              = max(row_id) OVER (PARTITION BY trade_date)
    )
    GROUP BY ALL
),
changes AS (
    SELECT trade_date, code, pct_change
    FROM stored_index_rows JOIN tracked_indices ON security = index_name
    ANTI JOIN delivered USING (trade_date)
    WHERE pct_change IS NOT NULL
    UNION ALL SELECT * FROM delivered
),
swings AS (
    SELECT trade_date, security, (high_price - low_price) / nullif(close_price, 0) AS swing
    FROM indices
    WHERE trade_date = (SELECT max(trade_date) FROM indices) AND swing IS NOT NULL
      AND security IN (SELECT index_name FROM tracked_indices WHERE kind = 'sector')
)
SELECT 'stocks_data' AS output_name, trade_date, symbol AS name, ma_20 AS value
FROM (SELECT *, $averages(symbol) FROM stocks)
UNION ALL SELECT 'indices', trade_date, security, ma_20 FROM (SELECT *, $averages(security) FROM indices)
UNION ALL SELECT 'index_pct', * FROM changes
UNION ALL SELECT 'index_latest', * FROM changes WHERE trade_date = (SELECT max(trade_date) FROM changes)
UNION ALL (SELECT 'volatility', trade_date, security, round_even(swing, 5) FROM swings ORDER BY -swing, security LIMIT 1)
UNION ALL (SELECT 'volatility', trade_date, security, round_even(swing, 5) FROM swings ORDER BY swing, security LIMIT 1)
UNION ALL
SELECT output_name, report_date, security, price
FROM (
    SELECT 'gainers_losers' AS output_name, report_date, security, close_price AS price FROM movers
    UNION ALL
    SELECT 'new_highs', report_date, security, new_price FROM (SELECT DISTINCT * FROM breakout_lines)
)
WHERE report_date = (SELECT max(trade_date) FROM price_lines) AND security IN (SELECT security FROM stocks)
