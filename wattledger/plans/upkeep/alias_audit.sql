SELECT plan, alias, target_key,
       CASE WHEN alias <> alias_key OR NOT in_use THEN 'unreachable'
            WHEN target_key = alias THEN 'identity'
            WHEN account_id IS NULL THEN 'dangling' ELSE 'effective' END AS verdict,
       if(verdict = 'unreachable', 0, coalesce(hits, 0)) AS hit_count
FROM aliases
LEFT JOIN (SELECT plan_key, label_key AS target_key, account_id FROM chart) USING (plan_key, target_key)
LEFT JOIN (SELECT plan_key, label_key AS alias, count(spelling) AS hits FROM label_cells GROUP BY ALL)
    USING (plan_key, alias)
