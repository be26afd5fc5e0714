SELECT * FROM change_matrix
