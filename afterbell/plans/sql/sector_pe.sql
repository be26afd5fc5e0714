SELECT snapshot_date, sector, count(*) AS stocks, median(adjusted_pe) AS median_pe
FROM ratios JOIN sectors USING (symbol)
WHERE adjusted_pe > 0
GROUP BY ALL
