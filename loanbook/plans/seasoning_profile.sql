SELECT CAST(floor((12 * (year(t.date) - year(c.origination_date)) + month(t.date) - month(c.origination_date)) / 12) AS INTEGER) AS seasoning_years,
    count(*) AS n_accounts, CAST(sum(t.balance) AS DECIMAL(38,2)) AS balance
FROM curated_tape t LEFT JOIN cohorts_once c ON t.baseloanid = c.baseloanid
WHERE t.date = DATE '2023-05-31' AND t.productid = 6 AND t.balance > 0
GROUP BY 1
