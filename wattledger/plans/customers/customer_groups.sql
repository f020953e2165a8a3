WITH RECURSIVE holdings AS (SELECT DISTINCT customer, meter FROM contracts WHERE customer IS NOT NULL),
links AS (SELECT DISTINCT a.customer, b.customer AS neighbour FROM holdings AS a JOIN holdings AS b USING (meter)),
reached(customer, other) AS (
    SELECT customer, customer FROM holdings
    UNION
    SELECT reached.customer, neighbour FROM reached JOIN links ON links.customer = other),
grouped AS (SELECT customer, min(other) AS group_key FROM reached GROUP BY customer)
SELECT customer, group_key, customer_count, meter_count
FROM grouped
JOIN (SELECT group_key, count(DISTINCT customer) AS customer_count, count(DISTINCT meter) AS meter_count
      FROM grouped JOIN holdings USING (customer) GROUP BY group_key)
USING (group_key)
