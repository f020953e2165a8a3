SELECT source_id, row_no, if(is_footer, 'lost_contract', 'kept_filler') AS finding, client, amount
FROM filled_rows
WHERE is_footer = (account_name <> '' OR meter_id <> '' OR product <> '')
