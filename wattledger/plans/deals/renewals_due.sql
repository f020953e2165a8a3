SELECT meter, end_date, (end_date - DATE '2026-01-01')::INTEGER AS days_left, account_name, seller_key, amount
FROM contracts
WHERE meter IS NOT NULL AND end_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter ORDER BY end_date DESC, source_id DESC, row_no DESC) = 1
    AND year(end_date) = 2026
