SELECT trade_date, security, adr,
       rank() OVER (PARTITION BY trade_date ORDER BY adr DESC)::INT AS volatility_rank
FROM index_bars
WHERE kind = 'sector' AND adr IS NOT NULL
