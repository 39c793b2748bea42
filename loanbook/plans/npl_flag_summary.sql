SELECT date, npl_flag, count(*) AS n_accounts, count(DISTINCT baseloanid) AS n_loans,
    CAST(sum(balance) AS DECIMAL(38,2)) AS balance, CAST(sum(arrears) AS DECIMAL(38,2)) AS arrears
FROM curated_tape WHERE productid = 6 GROUP BY date, npl_flag
