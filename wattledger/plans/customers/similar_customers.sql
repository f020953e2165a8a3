WITH names AS (SELECT DISTINCT customer, length(customer) AS size FROM contracts WHERE length(customer) >= 10)
SELECT a.customer AS customer_a, b.customer AS customer_b, levenshtein(a.customer, b.customer)::INTEGER AS distance
FROM (SELECT customer, size // 3 AS third, unnest(range(size - 2, size + 3)) AS near_size FROM names) AS a
JOIN names AS b ON b.size = near_size AND a.customer < b.customer
-- Two edits leave at least one third of a name untouched.
WHERE CASE WHEN contains(b.customer, a.customer[:third])
             OR contains(b.customer, a.customer[third + 1:2 * third])
             OR contains(b.customer, a.customer[2 * third + 1:]) THEN distance <= 2 END
