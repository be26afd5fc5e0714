SELECT report_date, listed.security, gain_loss, count(bars.symbol) AS matches,
       if(matches = 1, min(bars.symbol), NULL) AS symbol,
       CASE WHEN matches = 0 THEN 'unmatched'
            WHEN matches > 1 THEN 'ambiguous'
            WHEN min(close_price) IS NULL OR min(prev_cl_pr) IS NULL THEN 'no_price'
            WHEN gain_loss = 'G' AND min(close_price) > min(prev_cl_pr) THEN 'agrees'
            WHEN gain_loss = 'L' AND min(close_price) < min(prev_cl_pr) THEN 'agrees'
            ELSE 'disagrees' END AS verdict
FROM (SELECT DISTINCT report_date, security, gain_loss FROM movers WHERE security IS NOT NULL) listed
LEFT JOIN stock_bars bars ON trade_date = report_date AND bars.security = listed.security
GROUP BY report_date, listed.security, gain_loss
