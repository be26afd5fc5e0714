SELECT trade_date, sector, count(*) AS stocks, sum(mcap) AS total_mcap,
       sum(mcap * pct_change) / sum(mcap) AS weighted_change, avg(pct_change) AS equal_change
FROM stock_bars
JOIN sectors USING (symbol)
JOIN snapshots_in_force USING (trade_date)
JOIN caps USING (symbol)
WHERE snapshot_date = mcap_date AND mcap > 0 AND pct_change IS NOT NULL
GROUP BY ALL
