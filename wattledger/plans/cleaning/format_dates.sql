SELECT source_id, row_no, signed_text, start_text, end_text FROM read_rows
