WITH incoming AS (
    SELECT * FROM index_bars
    WHERE trade_date <= (
        SELECT min(trade_date) FROM price_lines
        WHERE trade_date > (SELECT max(trade_date) FROM stored_index_rows))
),
merged AS (
    SELECT *, 'kept' AS origin FROM stored_index_rows ANTI JOIN incoming USING (security, trade_date)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS origin FROM incoming SEMI JOIN stored_index_rows USING (security, trade_date)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin FROM incoming ANTI JOIN stored_index_rows USING (security, trade_date)
)
SELECT row_number() OVER (ORDER BY security, trade_date) AS row_position,
       trade_date, security, $prices(), $averages(security), origin
FROM merged
