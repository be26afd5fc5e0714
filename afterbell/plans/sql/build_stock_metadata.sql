SELECT symbol, security_name, sector, mcap, $cap_category() AS cap_category
FROM newest_caps LEFT JOIN sectors USING (symbol)
