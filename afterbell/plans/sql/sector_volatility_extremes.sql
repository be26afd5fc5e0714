SELECT first(security ORDER BY adr DESC, security) AS most_volatile_name,
       round_even(max(adr), 5) AS most_volatile_adr,
       first(security ORDER BY adr, security) AS least_volatile_name,
       round_even(min(adr), 5) AS least_volatile_adr
FROM index_bars_today
WHERE kind = 'sector' AND adr IS NOT NULL
