SELECT source_id, order_no, arg_min(shown_client, row_no) AS client, min(row_no) AS first_row_no,
       max(row_no) AS last_row_no, count(*) AS contract_count, sum(amount) AS total
FROM (SELECT *, count(nullif(shown_client, '')) OVER (PARTITION BY source_id ORDER BY row_no) AS order_no
      FROM contracts)
GROUP BY source_id, order_no
