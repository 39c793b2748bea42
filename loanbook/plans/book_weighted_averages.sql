WITH r AS (
    SELECT t.date, t.balance, t.totalrate, c.origination_date,
        12 * (year(t.date) - year(c.origination_date)) + month(t.date) - month(c.origination_date) AS seasoning
    FROM curated_tape t LEFT JOIN cohorts_once c ON t.baseloanid = c.baseloanid
    WHERE t.productid = 6 AND t.balance > 0
)
SELECT date, count(*) AS n_accounts, CAST(sum(balance) AS DECIMAL(38,2)) AS total_balance,
    CAST(sum(balance * totalrate) AS DOUBLE) / CAST(sum(balance) AS DOUBLE) AS wa_totalrate,
    CAST(sum(balance * seasoning) FILTER (WHERE origination_date IS NOT NULL) AS DOUBLE)
        / CAST(sum(balance) FILTER (WHERE origination_date IS NOT NULL) AS DOUBLE) AS wa_seasoning_months
FROM r GROUP BY date
