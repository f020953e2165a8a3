SELECT plan_key, label_key, arg_max(account_id, row_no) AS account_id, max(row_no) AS row_no,
       count(*) AS row_count, count(DISTINCT account_id) AS id_count
FROM chart_rows
GROUP BY plan_key, label_key
