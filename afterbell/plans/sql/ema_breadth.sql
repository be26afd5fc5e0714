SELECT trade_date,
       count(ema_20) AS eligible_20,
       count(*) FILTER (close_price > ema_20) AS above_20,
       above_20 / nullif(eligible_20, 0) AS share_20,
       count(ema_50) AS eligible_50,
       count(*) FILTER (close_price > ema_50) AS above_50,
       above_50 / nullif(eligible_50, 0) AS share_50,
       count(ema_200) AS eligible_200,
       count(*) FILTER (close_price > ema_200) AS above_200,
       above_200 / nullif(eligible_200, 0) AS share_200
FROM smoothed_bars
GROUP BY trade_date
