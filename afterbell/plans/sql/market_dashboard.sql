SELECT trade_date, count(*) AS stocks,
       count(*) FILTER (close_price > prev_cl_pr) AS advances,
       count(*) FILTER (close_price < prev_cl_pr) AS declines,
       count(*) FILTER (exact_close * 20 > sum_20) AS above_20,
       count(*) FILTER (exact_close * 50 > sum_50) AS above_50,
       count(*) FILTER (exact_close * 200 > sum_200) AS above_200,
       sum(net_trdval) AS traded_value,
       first(symbol ORDER BY pct_change DESC, symbol) FILTER (pct_change > 0) AS top_gainer,
       first(symbol ORDER BY pct_change, symbol) FILTER (pct_change < 0) AS top_loser
FROM averaged_bars SEMI JOIN universe USING (symbol)
GROUP BY ALL
