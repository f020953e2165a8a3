SELECT source_id, line_pos,
       client AS "Client",
       product AS "Lignes de la commande/Produit",
       display_type AS "Lignes de la commande/Type d'affichage",
       title AS "Lignes de la commande/Description1.1",
       meter_note AS "Lignes de la commande/Description2",
       signed_note AS "Lignes de la commande/Description",
       start_note AS "Lignes de la commande/Description3",
       end_note AS "Lignes de la commande/Description4",
       duration_note AS "Lignes de la commande/Description5",
       consumption_note AS "Lignes de la commande/Description6",
       quantity AS "Lignes de la commande/Quantité",
       unit_price AS "Lignes de la commande/Prix Unitaire",
       allocation AS "Lignes de la commande/Distribution Analytique"
FROM order_lines
