WITH e AS (SELECT DISTINCT baseloanid, upper(rtrim(criteria)) AS criteria FROM exclusion_criteria)
SELECT t.date, e.criteria, count(DISTINCT t.baseloanid) AS n_loans, CAST(sum(t.balance) AS DECIMAL(38,2)) AS balance
FROM curated_tape t JOIN e ON t.baseloanid = e.baseloanid
GROUP BY t.date, e.criteria
