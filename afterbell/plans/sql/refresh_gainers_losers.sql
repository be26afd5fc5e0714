SELECT * FROM newest_movers
