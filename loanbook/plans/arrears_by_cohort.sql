WITH r AS (
    SELECT c.origination_quarter AS cohort,
        12 * (year(t.date) - year(c.origination_date)) + month(t.date) - month(c.origination_date) AS months_on_book,
        s.arrears_bucket AS bucket, t.baseloanid,
        COALESCE(t.balance, 0) + COALESCE(m.charge_off_balance, 0) AS balance
    FROM curated_tape t
    JOIN loan_month_states s ON s.loanid = t.loanid AND s.date = t.date
    JOIN loan_month_measures m ON m.loanid = t.loanid AND m.date = t.date
    JOIN cohorts_once c ON c.baseloanid = t.baseloanid AND c.origination_date IS NOT NULL
    WHERE t.productid = 6
        AND t.baseloanid NOT IN (SELECT baseloanid FROM exclusion_criteria WHERE upper(rtrim(criteria)) = 'SOLD' AND baseloanid IS NOT NULL)
), g AS (
    SELECT cohort, months_on_book, bucket, count(DISTINCT baseloanid) AS n_loans,
        CAST(sum(balance) AS DECIMAL(38,2)) AS balance
    FROM r GROUP BY ALL
)
SELECT *, CAST(balance AS DOUBLE) / nullif(CAST(sum(balance) OVER (PARTITION BY cohort, months_on_book) AS DOUBLE), 0) AS share
FROM g
