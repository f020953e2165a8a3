SELECT field, miss.label_key, chart.label_key AS suggested_key, account_id,
       levenshtein(miss.label_key, chart.label_key)::INTEGER AS distance, contract_count
FROM (SELECT field, plan_key, label_key, count(*) AS contract_count FROM misses GROUP BY ALL) AS miss
JOIN chart USING (plan_key)
WHERE chart.label_key <> '' AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY field, miss.label_key ORDER BY distance, chart.label_key) = 1
