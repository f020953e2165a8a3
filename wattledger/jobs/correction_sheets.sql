WITH
newest AS (
    SELECT source_id, agency FROM exports
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY export_time DESC, source_id DESC) = 1),
judged AS (
    SELECT source_id, row_no, agency, account_name, meter_id,
           [if(figure[2] IS NULL OR contains(figure[1], ','), figure[1],
               replace(regexp_replace(printf('%.3f', figure[2]), '\.?0+$', ''), '.', ','))
            FOR figure IN [(unit_price, price), (duration_months, months), (annual_mwh, mwh)]] AS printed,
           if(months BETWEEN 1 AND 1200 AND months = floor(months), months, NULL)::INTEGER AS whole_months,
           concat_ws(',',
               if(annual_mwh <> '' AND mwh IS NULL, 'annual_mwh', NULL),
               if(abs(end_date + 1 - (start_date + to_months(whole_months))::DATE) > 1, 'duration_differs', NULL),
               if(duration_months <> '' AND months IS NULL, 'duration_months', NULL),
               if(end_date < start_date, 'ends_before_start', NULL),
               if(ends_on <> '' AND end_date IS NULL, 'ends_on', NULL),
               if(residual_id <> '' AND residual_id = partner_id, 'entries_merged', NULL),
               if(meter_id <> '' AND meter IS NULL, 'meter_id', NULL),
               if(partner_id IN ('', 'nan', '0'), 'no_partner_account', NULL),
               if(product_id IN ('', 'nan'), 'no_product_account', NULL),
               if(type_id IN ('', 'nan'), 'no_type_account', NULL),
               if(final_pct NOT BETWEEN 0 AND 100, 'share_out_of_range', NULL),
               if(first_pct = 1, 'share_reread', NULL),
               if(signed_date > start_date, 'signed_after_start', NULL),
               if(signed_on <> '' AND signed_date IS NULL, 'signed_on', NULL),
               if(starts_on <> '' AND start_date IS NULL, 'starts_on', NULL),
               if(list_sum([entry.pct FOR entry IN split]) <> 100, 'total_not_100', NULL),
               if(unit_price <> '' AND price IS NULL, 'unit_price', NULL)) AS faults
    FROM coded JOIN newest USING (source_id))
SELECT source_id, row_no, agency, row_number() OVER (PARTITION BY agency ORDER BY source_id, row_no) AS item_no,
       account_name, meter_id, printed[1] AS price_text, printed[2] AS months_text, printed[3] AS mwh_text, faults
FROM judged WHERE faults <> ''
