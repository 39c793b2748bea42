WITH v AS (SELECT *, count(*) AS copies FROM loan_months GROUP BY ALL)
SELECT loanid, date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM v GROUP BY loanid, date HAVING sum(copies) > 1
