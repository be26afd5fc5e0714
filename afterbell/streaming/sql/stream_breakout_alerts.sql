SELECT DISTINCT report_date, security, new_status
FROM breakout_lines
WHERE report_date IS NOT NULL AND new_status IN ('H', 'L')
  AND security IN (SELECT security FROM stored_stock_rows)
