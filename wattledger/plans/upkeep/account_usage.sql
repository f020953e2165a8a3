WITH uses AS (
    SELECT chart_row AS row_no, lookups.amount
    FROM lookups JOIN coded USING (source_id, row_no)
    WHERE field IN ('deal_type', 'product', partner_from))
SELECT row_no, plan_key, label_key,
       CASE WHEN row_no < max(row_no) OVER (PARTITION BY plan_key, label_key) THEN 'shadowed'
            WHEN count(amount) > 0 THEN 'used' ELSE 'unused' END AS state,
       count(amount) AS contract_count, coalesce(sum(amount), 0) AS total
FROM chart_rows LEFT JOIN uses USING (row_no)
WHERE plan_key IN (SELECT plan_key FROM field_plans)
GROUP BY row_no, plan_key, label_key
