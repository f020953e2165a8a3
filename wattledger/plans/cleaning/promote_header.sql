SELECT source_id, column_no, header, field FROM header_cells
