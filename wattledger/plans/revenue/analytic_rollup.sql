SELECT (4 - grouping(bu_id) - grouping(type_id) - grouping(product_id) - grouping(account_id))::INTEGER AS depth,
       bu_id, type_id, product_id, account_id, count(*) AS entry_count, sum(allocated) AS allocated
FROM entries
GROUP BY ROLLUP (bu_id, type_id, product_id, account_id)
HAVING count(*) > 0
