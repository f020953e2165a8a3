SELECT file_path, order_lines.*
FROM order_lines
JOIN (SELECT * FROM exports
      QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY export_time DESC, source_id DESC) = 1)
USING (source_id)
