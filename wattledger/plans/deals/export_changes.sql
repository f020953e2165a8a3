WITH versions AS (
    SELECT source_id, lag(source_id) OVER (PARTITION BY file_path ORDER BY export_time, source_id) AS previous_id
    FROM exports QUALIFY previous_id IS NOT NULL),
deals AS (
    SELECT source_id AS export_id, meter, start_date, amount,
           MAP {'account_name': account_name, 'annual_mwh': annual_mwh, 'deal_type': deal_type,
                'duration_months': duration_months, 'ends_on': ends_on, 'introducer': introducer,
                'meter_id': meter_id, 'product': product, 'seller': seller, 'share': share,
                'signed_on': signed_on, 'starts_on': starts_on, 'unit_price': unit_price} AS cells
    FROM deal_contracts
    QUALIFY row_number() OVER (PARTITION BY source_id, meter, start_date ORDER BY row_no DESC) = 1)
SELECT source_id, previous_id, meter, start_date,
       CASE WHEN older.amount IS NULL THEN 'added' WHEN newer.amount IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       coalesce(array_to_string(
           [name FOR name IN map_keys(newer.cells) IF newer.cells[name] <> older.cells[name]], ','
       ), '') AS changed_fields,
       older.amount AS old_amount, newer.amount AS new_amount
FROM (SELECT * FROM versions JOIN deals ON export_id = source_id) AS newer
FULL JOIN (SELECT * FROM versions JOIN deals ON export_id = previous_id) AS older
    USING (source_id, previous_id, meter, start_date)
WHERE change_kind <> 'changed' OR changed_fields <> ''
