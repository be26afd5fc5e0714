SELECT trade_date,
       first(security ORDER BY pct_change DESC, security) AS best_sector,
       max(pct_change) AS best_change,
       first(security ORDER BY pct_change, security) AS worst_sector,
       min(pct_change) AS worst_change
FROM index_bars
WHERE kind = 'sector' AND pct_change IS NOT NULL
GROUP BY ALL
