SELECT calendar_date,
       CASE WHEN isodow(calendar_date) > 5 THEN 'weekend'
            WHEN count(row_id) > 0 THEN 'trading'
            ELSE 'unavailable' END AS day_kind,
       count(row_id) AS feed_rows,
       count(DISTINCT (file_name, received_at)) FILTER (row_id IS NOT NULL) AS deliveries
FROM (
    SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM price_lines
)
LEFT JOIN price_lines ON trade_date = calendar_date
GROUP BY calendar_date
