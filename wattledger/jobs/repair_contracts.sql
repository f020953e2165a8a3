WITH
own AS (
    SELECT source_id, row_no, meter, nullif(account_name, '') AS account_name, nullif(product, '') AS product, mwh,
           start_date AS typed_start, end_date AS typed_end,
           if(months BETWEEN 1 AND 1200 AND months = floor(months), months, NULL)::INTEGER AS whole_months,
           coalesce(start_date, (end_date + 1 - to_months(whole_months))::DATE) AS first_day,
           coalesce(end_date, (start_date + to_months(whole_months))::DATE - 1) AS final_day
    FROM contracts),
offers AS (
    SELECT taker.source_id, taker.row_no, giver.account_name, giver.product, giver.mwh,
           (abs(giver.first_day - taker.first_day), giver.first_day, -giver.source_id, -giver.row_no) AS distance
    FROM own AS taker JOIN own AS giver USING (meter)
    WHERE (taker.account_name IS NULL OR taker.product IS NULL OR taker.mwh IS NULL)
      AND taker.first_day IS NOT NULL AND giver.first_day IS NOT NULL),
nearest AS (
    SELECT source_id, row_no, arg_min(account_name, distance) AS near_name,
           arg_min(product, distance) AS near_product, arg_min(mwh, distance) AS near_mwh
    FROM offers GROUP BY source_id, row_no)
SELECT source_id, row_no, meter, coalesce(own.account_name, near_name) AS account_name,
       coalesce(own.product, near_product) AS product, coalesce(own.mwh, near_mwh) AS mwh,
       first_day AS start_date, final_day AS end_date,
       concat_ws(',',
           if(own.account_name IS NULL AND near_name IS NOT NULL, 'account_name', NULL),
           if(typed_end IS NULL AND final_day IS NOT NULL, 'end_date', NULL),
           if(own.mwh IS NULL AND near_mwh IS NOT NULL, 'mwh', NULL),
           if(own.product IS NULL AND near_product IS NOT NULL, 'product', NULL),
           if(typed_start IS NULL AND first_day IS NOT NULL, 'start_date', NULL)) AS filled_fields
FROM own LEFT JOIN nearest USING (source_id, row_no)
