SELECT meter, start_date, source_id, row_no, account_name, end_date, amount,
       min(export_time) OVER deal AS first_seen, count(*) OVER deal AS times_seen
FROM deal_contracts JOIN exports USING (source_id)
WINDOW deal AS (PARTITION BY meter, start_date)
QUALIFY row_number() OVER (deal ORDER BY export_time DESC, source_id DESC, row_no DESC) = 1
