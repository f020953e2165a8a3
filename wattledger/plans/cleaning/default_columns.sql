-- Contracts are taken from bound_rows here.
SELECT source_id, field, count(row_no) AS contract_count
FROM field_columns JOIN header_verdicts USING (source_id) LEFT JOIN contracts USING (source_id)
WHERE status = 'ok' AND column_count = 0
GROUP BY ALL
