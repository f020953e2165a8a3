SELECT source_id, row_no, printf('%.3f', mwh)::DOUBLE AS mwh, mwh_text FROM read_rows
