SELECT * FROM smoothed_bars
