SELECT source_id,
       if(count(line_pos) > 1048575, 'too_large', 'written') AS status,
       count(line_pos) AS line_count,
       if(status = 'written', ['Client'] || ['Lignes de la commande/' || name FOR name IN [
           'Produit', 'Type d''affichage', 'Description1.1', 'Description2', 'Description', 'Description3',
           'Description4', 'Description5', 'Description6', 'Quantité', 'Prix Unitaire', 'Distribution Analytique'
       ]], NULL) AS header,
       if(status = 'written', coalesce(sum(unit_price), 0), NULL) AS price_total
FROM (SELECT source_id FROM export_log UNION SELECT source_id FROM contract_rows)
LEFT JOIN order_lines USING (source_id)
GROUP BY source_id
