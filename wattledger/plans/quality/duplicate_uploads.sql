SELECT source_id, first(source_id) OVER copies AS first_source_id, first(received_at) OVER copies AS first_received_at,
       row_number() OVER copies AS copy_no, octet_length(content) AS size_bytes
FROM export_files
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY received_at, source_id)
QUALIFY copy_no > 1
