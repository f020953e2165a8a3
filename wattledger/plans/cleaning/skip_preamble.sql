SELECT source_id, row_no, cells FROM sheet_rows WHERE row_no > 15
