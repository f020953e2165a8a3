-- Contracts are taken from bound_rows here.
SELECT * FROM order_lines
