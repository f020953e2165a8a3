SELECT *,
       if(signing_month = 'unknown', NULL,
          sum(allocated) OVER (PARTITION BY account_id, signing_month[:4] ORDER BY signing_month)) AS year_to_date
FROM (SELECT account_id, coalesce(strftime(signed_date, '%Y-%m'), 'unknown') AS signing_month,
             count(*) AS contract_count, sum(amount) AS gross, sum(allocated) AS allocated
      FROM entries GROUP BY 1, 2)
