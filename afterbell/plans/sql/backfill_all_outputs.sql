SELECT 'stocks_data' AS output_name, count(*) AS row_count, max(trade_date) AS last_date
FROM universe_bars
UNION ALL SELECT 'indices', count(*), max(trade_date) FROM index_bars
UNION ALL SELECT 'index_pct', count(*), max(trade_date) FROM change_matrix
UNION ALL SELECT 'index_latest', least(count(*), 1), max(trade_date) FROM change_matrix
UNION ALL SELECT 'volatility', 1, NULL
UNION ALL SELECT 'gainers_losers', count(*), NULL FROM newest_movers
UNION ALL SELECT 'new_highs', count(*), NULL FROM newest_breakouts
