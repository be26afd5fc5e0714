SELECT trade_date, $card_cells() FROM change_matrix ORDER BY trade_date DESC LIMIT 1
