SELECT trade_date, sector, count(*) AS stocks,
       count(*) FILTER (close_price > prev_cl_pr) AS advances,
       count(*) FILTER (close_price < prev_cl_pr) AS declines,
       count(ma_50) AS eligible_50,
       count(*) FILTER (exact_close * 50 > sum_50) AS above_50,
       above_50 / nullif(eligible_50, 0) AS share_50
FROM averaged_bars JOIN sectors USING (symbol)
GROUP BY trade_date, sector
