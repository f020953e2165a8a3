WITH newest AS (
    SELECT * FROM exports
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY export_time DESC, source_id DESC) = 1),
billed AS (
    SELECT *, row_number() OVER (PARTITION BY meter, start_date ORDER BY export_time, source_id, row_no) AS turn
    FROM deal_contracts JOIN newest USING (source_id))
SELECT meter, start_date, count(*) AS contract_count, count(DISTINCT source_id) AS export_count,
       arg_min(source_id, turn) AS first_source_id, arg_min(row_no, turn) AS first_row_no,
       sum(amount) FILTER (turn > 1) AS excess
FROM billed
GROUP BY meter, start_date
HAVING count(*) > 1
