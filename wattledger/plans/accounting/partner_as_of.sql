WITH in_force AS (
    SELECT source_id, row_no, received_at, field, if(removed, NULL, state.account_id) AS account_id
    FROM label_cells AS cell
    JOIN exports USING (source_id)
    LEFT JOIN aliases ON plan = '04 - Niveau' AND alias = cell.label_key
    LEFT JOIN chart_states AS state
        ON state.plan_key = cell.plan_key AND state.label_key = coalesce(target_key, cell.label_key)
        AND coalesce(edited_at, '-infinity') <= received_at
    WHERE field IN ('introducer', 'seller')
    QUALIFY row_number() OVER (PARTITION BY source_id, row_no, field
                               ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)
SELECT source_id, row_no, received_at,
       coalesce(arg_min(account_id, field), '0') AS partner_id,
       coalesce(min(field) FILTER (account_id IS NOT NULL), 'none') AS partner_from
FROM in_force
GROUP BY ALL
