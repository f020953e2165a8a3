SELECT source_id,
       CASE WHEN file_path IS NULL THEN 'no_log' WHEN landed IS NULL THEN 'no_rows' ELSE 'matched' END AS state,
       coalesce(landed, 0) AS row_count, file_path, received_at
FROM exports
FULL JOIN (SELECT source_id, count(*) AS landed FROM contract_rows GROUP BY ALL) USING (source_id)
