SELECT * FROM newest_breakouts
