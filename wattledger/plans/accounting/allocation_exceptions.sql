SELECT * FROM (
    SELECT source_id, row_no,
           unnest([if(first_pct = 1, 'share_reread', NULL),
                   if(final_pct < 0 OR final_pct > 100, 'share_out_of_range', NULL),
                   if(residual_id <> '' AND residual_id = partner_id, 'entries_merged', NULL),
                   if(total_pct <> 100, 'total_not_100', NULL),
                   if(type_id IN ('', 'nan'), 'no_type_account', NULL),
                   if(product_id IN ('', 'nan'), 'no_product_account', NULL),
                   if(partner_id IN ('', 'nan', '0'), 'no_partner_account', NULL)]) AS reason,
           amount, total_pct
    FROM (SELECT *, list_sum([entry.pct FOR entry IN split])::BIGINT AS total_pct FROM coded))
WHERE reason IS NOT NULL
