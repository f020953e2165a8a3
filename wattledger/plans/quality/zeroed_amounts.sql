SELECT source_id, row_no, unit_price AS price_text, likely_price AS recovered
FROM contracts
WHERE unit_price <> '' AND price IS NULL
