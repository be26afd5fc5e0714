SELECT report_date, count(*) AS mover_rows,
       count(*) FILTER (security_as_sent IN (SELECT security FROM universe_bars)) AS matched_raw,
       count(*) FILTER (security IN (SELECT security FROM universe_bars)) AS matched_trimmed
FROM mover_lines
WHERE gain_loss IN ('G', 'L') AND report_date IS NOT NULL
GROUP BY report_date
