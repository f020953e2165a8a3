WITH cells AS (
    SELECT source_id, unnest([
        ('client', client, true), ('account_name', account_name, true), ('product', product, true),
        ('deal_type', deal_type, true), ('introducer', introducer, true), ('seller', seller, true),
        ('meter_id', meter_id, meter IS NOT NULL), ('share', share, share_number IS NOT NULL),
        ('unit_price', unit_price, price IS NOT NULL), ('annual_mwh', annual_mwh, mwh IS NOT NULL),
        ('duration_months', duration_months, months IS NOT NULL), ('signed_on', signed_on, signed_date IS NOT NULL),
        ('starts_on', starts_on, start_date IS NOT NULL), ('ends_on', ends_on, end_date IS NOT NULL)
    ]::STRUCT(field VARCHAR, text VARCHAR, readable BOOLEAN)[], recursive := true)
    FROM contracts)
SELECT coalesce(agency, '') AS agency, field, count(*) AS contract_count, count(*) FILTER (text = '') AS blank_count,
       count(*) FILTER (text <> '' AND NOT readable) AS unreadable_count,
       count(DISTINCT nullif(text, '')) AS distinct_count, max(length(text))::INTEGER AS max_length
FROM cells LEFT JOIN exports USING (source_id)
GROUP BY 1, 2
