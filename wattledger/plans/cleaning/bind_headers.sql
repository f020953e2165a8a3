SELECT * FROM bound_rows
