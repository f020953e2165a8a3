SELECT field, label_key, first(spelling ORDER BY uses DESC, spelling) AS spelling, count(*) AS contract_count,
       count(DISTINCT source_id) AS export_count, sum(amount) AS total
FROM (SELECT *, count(*) OVER (PARTITION BY field, spelling) AS uses FROM misses)
GROUP BY field, label_key
