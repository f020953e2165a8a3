SELECT customer, count(*) AS contract_estimate, (sum(count(*)) OVER ())::BIGINT AS all_contracts
FROM contracts
WHERE customer IS NOT NULL
GROUP BY customer
QUALIFY 500 * contract_estimate >= all_contracts
