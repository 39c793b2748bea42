-- The cohort table counted once per base loan; differing rows count as absent.
SELECT baseloanid, origination_date, origination_quarter, chf_loan, original_balance
FROM (
    SELECT *, count(*) OVER (PARTITION BY baseloanid) AS n_versions
    FROM (SELECT DISTINCT * FROM cohort_dates)
)
WHERE n_versions = 1
