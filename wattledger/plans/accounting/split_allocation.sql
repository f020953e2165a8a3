SELECT source_id, row_no, entry_no, account_id, key_start || account_id AS analytic_key, pct, allocated
FROM entries
