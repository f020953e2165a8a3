SELECT input_rows.* FROM input_rows JOIN read_rows USING (source_id, row_no) WHERE NOT is_blank
