SELECT trade_date,
       count(ma_20) AS eligible_20,
       count(*) FILTER (exact_close * 20 > sum_20) AS above_20,
       above_20 / nullif(eligible_20, 0) AS share_20,
       count(ma_50) AS eligible_50,
       count(*) FILTER (exact_close * 50 > sum_50) AS above_50,
       above_50 / nullif(eligible_50, 0) AS share_50,
       count(ma_200) AS eligible_200,
       count(*) FILTER (exact_close * 200 > sum_200) AS above_200,
       above_200 / nullif(eligible_200, 0) AS share_200
FROM averaged_bars
GROUP BY trade_date
