WITH deals AS (
    SELECT * FROM deal_contracts WHERE supplier <> ''
    QUALIFY row_number() OVER (PARTITION BY meter, start_date ORDER BY source_id DESC, row_no DESC) = 1)
SELECT from_supplier, supplier AS to_supplier, count(*) AS move_count, sum(coalesce(mwh, 0)) AS mwh,
       count(*) / sum(count(*)) OVER (PARTITION BY from_supplier) AS move_share
FROM (SELECT *, lag(supplier) OVER (PARTITION BY meter ORDER BY start_date) AS from_supplier FROM deals)
WHERE from_supplier IS NOT NULL
GROUP BY 1, 2
