SELECT source_id, row_no, product_key, rate, median(rate) OVER (PARTITION BY product_key) AS median_rate,
       CASE WHEN rate > 10 * median_rate THEN 'high' WHEN rate < median_rate / 10 THEN 'low' END AS side
FROM (SELECT *, price / (mwh * months / 12) AS rate FROM contracts WHERE price > 0 AND mwh > 0 AND months > 0)
WHERE isfinite(rate)
QUALIFY side IS NOT NULL
