SELECT trade_date, security, close_price, pct_change, $averages(security)
FROM index_bars
WHERE kind = 'headline'
