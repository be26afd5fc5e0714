SELECT trade_date, symbol, count(*) AS versions,
       count(DISTINCT close_price) + max(if(close_price IS NULL, 1, 0)) AS distinct_closes,
       first(close_price ORDER BY row_id) AS first_close,
       last(close_price ORDER BY row_id) AS final_close,
       (last(received_at ORDER BY row_id)::DATE - trade_date)::INT AS days_to_final
FROM equity_lines
GROUP BY trade_date, symbol
HAVING distinct_closes > 1
