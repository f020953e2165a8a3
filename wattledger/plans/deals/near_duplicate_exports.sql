WITH deals AS (
    SELECT *, count(*) OVER (PARTITION BY source_id) AS size
    FROM (SELECT DISTINCT source_id, meter, start_date FROM deal_contracts))
SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM deals AS a JOIN deals AS b USING (meter, start_date)
WHERE a.source_id < b.source_id
GROUP BY a.source_id, b.source_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
