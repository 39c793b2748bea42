WITH v AS (SELECT *, count(*) AS copies FROM cohort_dates GROUP BY ALL)
SELECT baseloanid, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflicting
FROM v GROUP BY baseloanid HAVING sum(copies) > 1
