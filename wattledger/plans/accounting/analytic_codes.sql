SELECT source_id, row_no, bu_id, type_id, product_id, partner_id, residual_id, partner_from FROM coded
