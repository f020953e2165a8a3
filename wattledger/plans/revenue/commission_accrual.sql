SELECT product_key, strftime(month, '%Y-%m') AS supply_month, count(*) AS active_count,
       sum(amount * (least(end_date, last_day(month)) - greatest(start_date, month) + 1) / (end_date - start_date + 1))
           AS accrued
FROM (SELECT product_key, amount, start_date, end_date,
             unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE AS month
      FROM contracts WHERE start_date <= end_date)
GROUP BY 1, 2
