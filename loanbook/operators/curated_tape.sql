-- The loaded tape reduced to one row per (loanid, date): a key whose rows are
-- all equal keeps that row once; a key with differing rows is left out.
SELECT * EXCLUDE (n_versions)
FROM (
    SELECT *, count(*) OVER (PARTITION BY loanid, date) AS n_versions
    FROM (SELECT DISTINCT * FROM loan_months)
)
WHERE n_versions = 1
