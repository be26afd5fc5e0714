SELECT received_at::DATE AS arrival_date, count(*) AS rows_received,
       count(*) FILTER (trade_date IS NULL) AS undated_rows,
       count(*) FILTER (received_at::DATE > trade_date) AS late_rows,
       max(received_at::DATE - trade_date)::INT AS max_delay_days
FROM price_lines
GROUP BY ALL
