SELECT source_id, row_no, is_internal, bu_id, residual_id FROM coded
