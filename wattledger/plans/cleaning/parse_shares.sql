SELECT source_id, row_no, first_pct, final_pct FROM read_rows
