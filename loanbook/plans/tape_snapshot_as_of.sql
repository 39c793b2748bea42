WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY loanid ORDER BY date DESC) AS rn
    FROM curated_tape WHERE date <= DATE '2023-05-31'
)
SELECT loanid, baseloanid, date AS snapshot_date, balance, arrears, dpd, closure_type,
    CAST(12 * (2023 - year(date)) + 5 - month(date) AS INTEGER) AS months_stale
FROM r WHERE rn = 1
