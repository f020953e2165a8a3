SELECT source_id, file_path, count(row_no) AS input_rows, count(*) FILTER (read_rows.is_blank) AS blank_rows,
       count(*) FILTER (is_footer) AS footer_rows, count(*) FILTER (NOT is_footer) AS contract_count,
       2 * contract_count AS line_count, 13 AS column_count
FROM read_rows LEFT JOIN filled_rows USING (source_id, row_no) FULL JOIN exports USING (source_id)
GROUP BY source_id, file_path
