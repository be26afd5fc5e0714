SELECT trade_date, count(*) AS stocks,
       first(symbol ORDER BY adr DESC, symbol) AS most_symbol, max(adr) AS most_adr,
       first(symbol ORDER BY adr, symbol) AS least_symbol, min(adr) AS least_adr
FROM stock_bars
WHERE adr IS NOT NULL
GROUP BY ALL
