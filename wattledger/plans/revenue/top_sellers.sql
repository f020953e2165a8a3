SELECT signing_quarter,
       row_number() OVER (PARTITION BY signing_quarter ORDER BY round(total, 2) DESC, seller_key)::INTEGER AS place,
       seller_key, contract_count, total
FROM (SELECT year(signed_date) || '-Q' || quarter(signed_date) AS signing_quarter, seller_key,
             count(*) AS contract_count, sum(amount) AS total
      FROM contracts WHERE signed_date IS NOT NULL AND seller_key <> '' GROUP BY 1, 2)
QUALIFY place <= 10
