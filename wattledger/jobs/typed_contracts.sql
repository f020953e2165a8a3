SELECT source_id, row_no, supplier, customer, meter, product_key, price, months, mwh,
       signed_date, start_date, end_date,
       concat_ws(',',
           if(annual_mwh <> '' AND mwh IS NULL, 'annual_mwh', NULL),
           if(duration_months <> '' AND months IS NULL, 'duration_months', NULL),
           if(ends_on <> '' AND end_date IS NULL, 'ends_on', NULL),
           if(meter_id <> '' AND meter IS NULL, 'meter_id', NULL),
           if(signed_on <> '' AND signed_date IS NULL, 'signed_on', NULL),
           if(starts_on <> '' AND start_date IS NULL, 'starts_on', NULL),
           if(unit_price <> '' AND price IS NULL, 'unit_price', NULL)) AS bad_fields
FROM contracts
