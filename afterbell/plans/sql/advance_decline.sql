SELECT *, advances / nullif(declines, 0) AS ad_ratio,
       sum(advances - declines) OVER (ORDER BY trade_date)::BIGINT AS ad_line
FROM (SELECT trade_date, $move_counts() FROM stock_bars GROUP BY ALL)
