SELECT symbol, index_name, count(*) AS pairs,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (SELECT trade_date, symbol, pct_change AS y FROM stock_bars)
JOIN (
    SELECT trade_date, security AS index_name, pct_change AS x FROM index_bars WHERE kind = 'headline'
) USING (trade_date)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
HAVING pairs >= 20
