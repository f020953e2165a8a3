WITH shares AS (
    SELECT introducer_key, final_pct AS usual_pct, count(*) AS uses,
           sum(count(*)) OVER (PARTITION BY introducer_key) AS all_uses
    FROM contracts WHERE introducer_key NOT IN ('', 'MAISON ENERGIE') GROUP BY 1, 2)
SELECT source_id, row_no, introducer_key, final_pct AS share_pct, usual_pct,
       amount * (final_pct::DOUBLE - usual_pct) / 100 AS overpaid
FROM contracts JOIN shares USING (introducer_key)
WHERE 2 * uses > all_uses AND final_pct <> usual_pct
