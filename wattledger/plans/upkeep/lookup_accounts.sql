SELECT field, spellings.label_key, coalesce(target_key, spellings.label_key) AS lookup_key, account_id,
       sum(row_count)::BIGINT AS row_count
FROM spellings
JOIN field_plans USING (field)
LEFT JOIN aliases ON in_use AND aliases.plan_key = field_plans.plan_key AND alias = spellings.label_key
LEFT JOIN chart ON chart.plan_key = field_plans.plan_key AND chart.label_key = coalesce(target_key, spellings.label_key)
GROUP BY ALL
