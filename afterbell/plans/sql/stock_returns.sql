SELECT * EXCLUDE (security, position_52w) FROM stock_returns_today
