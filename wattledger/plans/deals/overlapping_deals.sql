SELECT *,
       max(end_date) OVER (PARTITION BY meter ORDER BY start_date, end_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until,
       (least(end_date, covered_until) - start_date + 1)::INTEGER AS overlap_days
FROM (SELECT DISTINCT meter, start_date, end_date FROM deal_contracts WHERE start_date <= end_date)
QUALIFY start_date <= covered_until
