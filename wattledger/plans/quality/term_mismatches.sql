SELECT source_id, row_no, 'ends_before_start' AS reason, (end_date - start_date)::INTEGER AS days_off
FROM contracts WHERE end_date < start_date
UNION ALL
SELECT source_id, row_no, 'signed_after_start', (signed_date - start_date)::INTEGER
FROM contracts WHERE signed_date > start_date
UNION ALL
SELECT source_id, row_no, 'duration_differs',
       (end_date - ((start_date + to_months(whole_months))::DATE - 1))::INTEGER AS days_off
FROM (SELECT *, if(months BETWEEN 1 AND 1200 AND months = floor(months), months, NULL)::INTEGER AS whole_months
      FROM contracts)
WHERE abs(days_off) > 1
