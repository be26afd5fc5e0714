WITH cells AS (
    SELECT file_name, column_name, $trimmed(sent) IS NULL AS is_blank,
           if(column_name = 'net_trdqty', $whole_number(sent), $number(sent)) AS amount
    FROM price_feed
    UNPIVOT INCLUDE NULLS (sent FOR column_name IN ($prices(), net_trdval, net_trdqty))
)
SELECT file_name, column_name, count(*) FILTER (is_blank) AS missing, count(amount) AS readable,
       count(*) FILTER (NOT is_blank AND amount IS NULL) AS unreadable,
       min(amount) AS min_value, max(amount) AS max_value
FROM cells
GROUP BY ALL
