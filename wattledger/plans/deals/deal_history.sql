WITH sightings AS (
    SELECT *, (amount, final_pct, introducer_key) AS terms FROM deal_contracts JOIN exports USING (source_id)
    QUALIFY row_number() OVER (PARTITION BY source_id, meter, start_date ORDER BY row_no DESC) = 1),
changes AS (
    SELECT * FROM sightings
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY meter, start_date ORDER BY export_time, source_id))
SELECT meter, start_date, (row_number() OVER deal)::INTEGER AS version_no, source_id, amount, final_pct AS share_pct,
       introducer_key, export_time AS valid_from, lead(export_time) OVER deal AS valid_to
FROM changes
WINDOW deal AS (PARTITION BY meter, start_date ORDER BY export_time, source_id)
