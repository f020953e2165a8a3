WITH partners AS (SELECT * FROM chart WHERE plan_key = '04 - NIVEAU'),
renames AS (SELECT * FROM aliases WHERE plan = '04 - Niveau')
SELECT coalesce(by_introducer.account_id, by_seller.account_id, '0') AS partner_id,
       count(*) AS row_count, sum(amount) AS gross, sum(amount * final_pct / 100) AS partner_share
FROM read_rows
LEFT JOIN renames AS introducer_alias ON introducer_alias.alias = introducer_key
LEFT JOIN renames AS seller_alias ON seller_alias.alias = seller_key
LEFT JOIN partners AS by_introducer ON by_introducer.label_key = coalesce(introducer_alias.target_key, introducer_key)
LEFT JOIN partners AS by_seller ON by_seller.label_key = coalesce(seller_alias.target_key, seller_key)
WHERE product <> ''
GROUP BY ALL
