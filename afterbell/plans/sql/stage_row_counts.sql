WITH stages(stage, day, key) AS (
    SELECT 'stocks', trade_date, if(series = 'EQ', symbol, NULL) FROM price_lines
    UNION ALL
    SELECT 'indices', trade_date, if(ind_sec = 'Y' AND series IS NULL, index_name, NULL)
    FROM price_lines LEFT JOIN tracked_indices ON security = index_name
    UNION ALL SELECT 'mcap', snapshot_date, if(series = 'EQ', symbol, NULL) FROM cap_lines
    UNION ALL SELECT 'pe', snapshot_date, symbol FROM ratio_lines
    UNION ALL SELECT 'movers', report_date, if(gain_loss IN ('G', 'L'), security, NULL) FROM mover_lines
    UNION ALL SELECT 'breakouts', report_date, security FROM breakout_lines
)
SELECT stage, count(stages.stage) AS raw_rows, count(day) AS dated_rows,
       count(key) FILTER (day IS NOT NULL) AS kept_rows,
       count(DISTINCT (day, key)) FILTER (day IS NOT NULL AND key IS NOT NULL) AS distinct_keys
FROM (SELECT unnest(['stocks', 'indices', 'mcap', 'pe', 'movers', 'breakouts']) AS stage)
LEFT JOIN stages USING (stage)
GROUP BY ALL
