WITH billed AS (
    SELECT supplier, date_trunc('month', signed_date) AS month, count(*) AS contract_count,
           count(DISTINCT meter) AS meter_count, sum(coalesce(mwh, 0)) AS mwh, sum(amount) AS total
    FROM contracts WHERE signed_date IS NOT NULL GROUP BY 1, 2)
SELECT this.supplier, strftime(this.month, '%Y-%m') AS signing_month, this.contract_count, this.meter_count,
       this.mwh, this.total, earlier.total AS prior_year_total
FROM billed AS this
LEFT JOIN billed AS earlier ON earlier.supplier = this.supplier AND earlier.month = this.month - INTERVAL 1 YEAR
