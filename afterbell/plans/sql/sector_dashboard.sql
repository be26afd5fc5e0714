WITH members AS (
    SELECT sector AS code, count(*) AS stocks,
           count(*) FILTER (close_price > prev_cl_pr) AS advances,
           count(*) FILTER (close_price < prev_cl_pr) AS declines,
           sum(mcap) AS total_mcap, median(adjusted_pe) FILTER (adjusted_pe > 0) AS median_pe
    FROM stock_bars
    JOIN sectors USING (symbol)
    LEFT JOIN newest_caps USING (symbol)
    LEFT JOIN newest_ratios USING (symbol)
    WHERE trade_date = (SELECT max(trade_date) FROM index_bars)
    GROUP BY sector
)
SELECT code AS sector, index_name, close_price, pct_change, adr, coalesce(stocks, 0) AS stocks,
       coalesce(advances, 0) AS advances, coalesce(declines, 0) AS declines, total_mcap, median_pe
FROM tracked_indices LEFT JOIN index_bars_today USING (code) LEFT JOIN members USING (code)
WHERE tracked_indices.kind = 'sector'
