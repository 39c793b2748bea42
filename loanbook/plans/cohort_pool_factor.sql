WITH pop AS (
    SELECT t.*, c.origination_date, c.origination_quarter, c.chf_loan, c.original_balance
    FROM curated_tape t JOIN cohorts_once c ON t.baseloanid = c.baseloanid
    WHERE t.productid = 6 AND t.subaccount IN (0, 1)
      AND t.loanid NOT LIKE '%006-00446%'
      AND (t.loanid_old IS NULL OR (substring(t.loanid_old, 5, 3) NOT IN ('007', '021') AND t.loanid_old NOT LIKE '%006-00446%'))
      AND c.origination_date IS NOT NULL
      AND t.baseloanid NOT IN (SELECT baseloanid FROM exclusion_criteria)
),
o AS (
    SELECT origination_quarter AS cohort, sum(original_balance) AS original
    FROM (SELECT DISTINCT origination_quarter, baseloanid, original_balance FROM pop)
    GROUP BY origination_quarter
),
b AS (
    SELECT origination_quarter AS cohort, date, sum(balance) AS outstanding
    FROM pop GROUP BY origination_quarter, date
)
SELECT b.cohort, b.date, CAST(b.outstanding AS DECIMAL(38,2)) AS outstanding, CAST(o.original AS DECIMAL(38,2)) AS original,
    CASE WHEN o.original <> 0 THEN CAST(b.outstanding AS DOUBLE) / CAST(o.original AS DOUBLE) END AS pool_factor
FROM b LEFT JOIN o ON b.cohort IS NOT DISTINCT FROM o.cohort
