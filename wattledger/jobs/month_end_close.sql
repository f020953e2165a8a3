WITH newest AS (
    SELECT source_id, export_time FROM exports
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY export_time DESC, source_id DESC) = 1),
counted AS (
    SELECT source_id, row_no, date_trunc('month', export_time)::DATE AS billed_in
    FROM contracts JOIN newest USING (source_id)
    QUALIFY meter IS NULL OR start_date IS NULL
        OR row_number() OVER (PARTITION BY meter, start_date ORDER BY export_time, source_id, row_no) = 1),
periods AS (
    SELECT account_id, allocated, billed_in, if(start_date <= end_date, start_date, billed_in) AS first_day,
           if(start_date <= end_date, end_date, billed_in) AS final_day
    FROM entries JOIN counted USING (source_id, row_no)),
earnings AS (
    SELECT account_id, billed_in, earned_in,
           sum(allocated * (least(final_day, last_day(earned_in)) - greatest(first_day, earned_in) + 1)
               / (final_day - first_day + 1)) AS value
    FROM (SELECT *, unnest(generate_series(date_trunc('month', first_day), final_day, INTERVAL 1 MONTH))::DATE
                        AS earned_in
          FROM periods)
    GROUP BY ALL),
months AS (
    SELECT account_id, unnest(generate_series(
               min(least(billed_in, earned_in)), max(greatest(billed_in, earned_in)), INTERVAL 1 MONTH))::DATE AS month
    FROM earnings GROUP BY account_id)
SELECT account_id, strftime(month, '%Y-%m') AS close_month,
       sum(if(billed_in = month, value, 0)) AS billed,
       sum(if(earned_in = month, value, 0)) AS earned,
       sum(if(billed_in <= month AND month < earned_in, value, 0)) AS deferred,
       sum(if(earned_in <= month AND month < billed_in, value, 0)) AS unbilled
FROM months JOIN earnings USING (account_id)
GROUP BY 1, 2
