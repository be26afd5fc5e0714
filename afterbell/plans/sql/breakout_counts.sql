SELECT report_date,
       count(DISTINCT security) FILTER (new_status = 'H') AS new_highs,
       count(DISTINCT security) FILTER (new_status = 'L') AS new_lows,
       new_highs - new_lows AS net_highs
FROM breakout_lines
WHERE report_date IS NOT NULL
GROUP BY report_date
