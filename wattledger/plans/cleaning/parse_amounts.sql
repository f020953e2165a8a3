SELECT source_id, row_no, amount, price IS NOT NULL AS is_number FROM read_rows
