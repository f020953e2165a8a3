SELECT introducer AS spelling, levenshtein(introducer_key, 'MAISON ENERGIE')::INTEGER AS distance,
       count(*) AS contract_count, count(DISTINCT source_id) AS export_count, sum(amount) AS total
FROM contracts
WHERE upper(introducer) <> 'MAISON ENERGIE' AND distance <= 2
GROUP BY ALL
