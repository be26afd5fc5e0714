SELECT * FROM stored_stock_rows
