-- Every combination of kept dimensions, with its distinct base loans.
WITH r AS (
    SELECT t.date, t.baseloanid, t.balance, t.arrears, m.payment_received, m.prepayment, k.loan_type,
        COALESCE(k.fixed_floating, 'unknown') AS int_rate_type,
        s.arrears_bucket AS bucket,
        COALESCE(c.origination_quarter, 'unknown') AS cohort
    FROM curated_tape t
    JOIN loan_month_measures m ON m.loanid IS NOT DISTINCT FROM t.loanid AND m.date IS NOT DISTINCT FROM t.date
    JOIN loan_month_states s ON s.loanid IS NOT DISTINCT FROM t.loanid AND s.date IS NOT DISTINCT FROM t.date
    JOIN loan_month_rate_types k ON k.loanid IS NOT DISTINCT FROM t.loanid AND k.date IS NOT DISTINCT FROM t.date
    LEFT JOIN cohorts_once c ON c.baseloanid = t.baseloanid
    WHERE t.productid = 6
)
SELECT date,
    CASE WHEN GROUPING(loan_type) = 1 THEN 'ALL' ELSE loan_type END AS loan_type,
    CASE WHEN GROUPING(int_rate_type) = 1 THEN 'ALL' ELSE int_rate_type END AS int_rate_type,
    CASE WHEN GROUPING(bucket) = 1 THEN 'ALL' ELSE bucket END AS bucket,
    CASE WHEN GROUPING(cohort) = 1 THEN 'ALL' ELSE cohort END AS cohort,
    count(DISTINCT baseloanid) AS n_loans,
    CAST(sum(balance) AS DECIMAL(38,2)) AS balance,
    CAST(sum(arrears) AS DECIMAL(38,2)) AS arrears,
    CAST(sum(payment_received) AS DECIMAL(38,2)) AS payment_received,
    CAST(sum(prepayment) AS DECIMAL(38,2)) AS prepayment
FROM r GROUP BY date, CUBE (loan_type, int_rate_type, bucket, cohort)
