SELECT source_id, row_no, client, product, concat_ws(' ', 'Contrat Energie', nullif(product, '')) AS title,
       '1' AS quantity, amount AS unit_price, allocation
FROM coded
