WITH periods AS (SELECT DISTINCT meter, start_date, end_date FROM deal_contracts WHERE start_date <= end_date)
SELECT meter, ended.end_date + 1 AS first_day, min(later.start_date) - 1 AS last_day,
       (last_day - ended.end_date)::INTEGER AS gap_days
FROM periods AS ended JOIN periods AS later USING (meter)
WHERE later.end_date > ended.end_date
GROUP BY meter, ended.end_date
HAVING gap_days > 0
