WITH versions AS (
    SELECT source_id, lag(source_id) OVER (PARTITION BY file_path ORDER BY export_time, source_id) AS previous_id
    FROM exports QUALIFY previous_id IS NOT NULL),
totals AS (
    SELECT source_id AS export_id, key_start || account_id AS analytic_key, sum(allocated) AS total
    FROM entries GROUP BY ALL)
SELECT source_id, previous_id, analytic_key, coalesce(older.total, 0) AS posted,
       coalesce(newer.total, 0) AS corrected, corrected - posted AS correction
FROM (SELECT * FROM versions JOIN totals ON export_id = source_id) AS newer
FULL JOIN (SELECT * FROM versions JOIN totals ON export_id = previous_id) AS older
    USING (source_id, previous_id, analytic_key)
WHERE abs(round(correction, 6)) >= 0.005
