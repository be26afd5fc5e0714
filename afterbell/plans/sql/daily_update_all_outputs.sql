WITH incoming AS (
    SELECT * FROM incoming_bars WHERE trade_date <= (FROM stock_run_day)
),
stocks AS (
    SELECT trade_date, security FROM stored_stock_rows ANTI JOIN incoming USING (symbol, trade_date)
    UNION ALL SELECT trade_date, security FROM incoming
),
indices AS (
    SELECT trade_date, security FROM stored_index_rows
    UNION SELECT trade_date, security FROM index_bars WHERE trade_date <= (FROM stock_run_day)
),
matrix AS (
    SELECT trade_date FROM stored_index_rows JOIN tracked_indices ON security = index_name
    WHERE pct_change IS NOT NULL
    UNION
    SELECT trade_date FROM index_lines
    WHERE pct_change IS NOT NULL AND trade_date <= (FROM stock_run_day)
)
SELECT 'stocks_data' AS output_name, count(*) AS row_count, max(trade_date) AS last_date FROM stocks
UNION ALL SELECT 'indices', count(*), max(trade_date) FROM indices
UNION ALL SELECT 'index_pct', count(*), max(trade_date) FROM matrix
UNION ALL SELECT 'index_latest', least(count(*), 1), max(trade_date) FROM matrix
UNION ALL SELECT 'volatility', 1, NULL
UNION ALL
SELECT 'gainers_losers', count(*), NULL FROM movers
WHERE report_date = (FROM stock_run_day) AND security IN (SELECT security FROM stocks)
UNION ALL
SELECT 'new_highs', count(*), NULL FROM (SELECT DISTINCT * FROM breakout_lines)
WHERE report_date = (FROM stock_run_day) AND security IN (SELECT security FROM stocks)
